WITH pairs AS (
    SELECT feature, quarter, round(value, 9) AS x, round(next_excess_ret, 9) AS y
    FROM feature_values JOIN outperform_targets USING (ticker, quarter)
    WHERE next_excess_ret IS NOT NULL
), ranked AS (
    SELECT feature, quarter,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL
    WINDOW by_x AS (PARTITION BY feature, quarter ORDER BY x),
           by_y AS (PARTITION BY feature, quarter ORDER BY y)
), cells AS (
    SELECT feature, quarter, if(quarter <= DATE '2020-12-31', 'train', 'test') AS split,
           count(x_rank) AS n_pairs,
           CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
                THEN corr(x_rank, y_rank) END AS rank_corr
    FROM (SELECT DISTINCT feature, quarter FROM pairs) LEFT JOIN ranked USING (feature, quarter)
    GROUP BY 1, 2
)
SELECT *, avg(rank_corr) OVER w AS mean_corr, stddev_samp(rank_corr) OVER w AS sd_corr
FROM cells
WINDOW w AS (PARTITION BY feature, split)
