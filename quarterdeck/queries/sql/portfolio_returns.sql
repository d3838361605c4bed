SELECT run_tag, news_source, model_name, quarter,
       avg(next_excess_ret) FILTER (side = 'long') AS long_excess,
       avg(next_excess_ret) FILTER (side = 'short') AS short_excess,
       long_excess - short_excess AS long_short,
       product(1 + long_excess) OVER w - 1 AS cum_long_only,
       product(1 + long_short) OVER w - 1 AS cum_long_short
FROM quarterly_top_bottom
GROUP BY run_tag, news_source, model_name, quarter
WINDOW w AS (PARTITION BY run_tag, news_source, model_name ORDER BY quarter)
