SELECT run_tag, news_source, model_name, quarter, count(*) AS n_rows,
       avg(y_outperf) FILTER (place <= 20) AS precision_at_k,
       avg(next_excess_ret) FILTER (place <= 20) AS avg_next_excess
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY run_tag, news_source, model_name, quarter ORDER BY score DESC, ticker) AS place
    FROM forecast_outcomes
    WHERE split = 'test'
)
GROUP BY ALL
