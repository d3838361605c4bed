WITH filled AS (
    SELECT *, coalesce(prepared, 0) AS value FROM prepared_values
), moments AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM filled WHERE split = 'train' GROUP BY feature
)
SELECT ticker, quarter, split, y_outperf,
       map(list(feature), list((value - coalesce(mean, 0)) / coalesce(scale, 1))) AS features
FROM filled LEFT JOIN moments USING (feature)
GROUP BY ALL
