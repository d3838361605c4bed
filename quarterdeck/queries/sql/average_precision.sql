SELECT run_tag, news_source, model_name, split, count(*) AS n_rows,
       coalesce(avg(precision_here) FILTER (y_outperf = 1), 0) AS ap
FROM (
    SELECT *, avg(y_outperf) OVER (
        PARTITION BY run_tag, news_source, model_name, split ORDER BY score DESC) AS precision_here
    FROM forecast_outcomes
)
GROUP BY ALL
