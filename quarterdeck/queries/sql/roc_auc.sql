-- The rank-sum form of the area, with tied scores sharing their mean rank.
SELECT run_tag, news_source, model_name, split,
       count(*) FILTER (y_outperf = 1) AS n_positive, count(*) FILTER (y_outperf = 0) AS n_negative,
       (sum(mean_rank * y_outperf) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM forecast_outcomes
    WINDOW w AS (PARTITION BY run_tag, news_source, model_name, split ORDER BY score)
)
GROUP BY run_tag, news_source, model_name, split
