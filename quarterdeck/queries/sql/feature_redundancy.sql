WITH known AS (
    SELECT feature, ticker, quarter, round(value, 9) AS x
    FROM feature_values JOIN outperform_targets USING (ticker, quarter)
    WHERE split = 'train'
), ranked AS (
    SELECT feature, ticker, quarter,
           if(x IS NULL, 0, rank() OVER upwards - rank() OVER downwards)::DOUBLE AS centred
    FROM known
    WINDOW upwards AS (PARTITION BY feature, quarter ORDER BY x NULLS LAST),
           downwards AS (PARTITION BY feature, quarter ORDER BY x DESC NULLS LAST)
), cells AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, quarter,
           CASE WHEN max(a.centred) > 0 AND max(b.centred) > 0
                THEN corr(a.centred, b.centred) END AS rank_corr
    FROM ranked a JOIN ranked b USING (ticker, quarter)
    WHERE a.feature < b.feature
    GROUP BY 1, 2, 3
)
SELECT feature_a, feature_b, count(rank_corr) AS n_quarters, avg(rank_corr) AS mean_corr,
       min(rank_corr) AS min_corr, max(rank_corr) AS max_corr,
       coalesce(round(greatest(min_corr, -max_corr), 9) >= 0.95, false) AS is_redundant
FROM cells
GROUP BY 1, 2
