SELECT split, count(*) AS n_rows, count(*) FILTER (y_outperf = 1) AS n_positive,
       avg(y_outperf) AS positive_share, min(quarter) AS first_quarter, max(quarter) AS last_quarter
FROM outperform_targets
WHERE split IS NOT NULL
GROUP BY split
