-- The 15 published metrics of each scored stock, now and one panel row earlier.
SELECT ticker, quarter, lag(quarter) OVER w AS prior_quarter, feature AS metric,
       coalesce(value, q50) AS cur, lag(cur) OVER w AS prev, (cur - prev) / nullif(prev, 0) AS qoq
FROM feature_values LEFT JOIN history_quantiles USING (feature)
WHERE NOT regexp_matches(feature, '^log1p_|_pctchg_|_lag|^News(Pos|Neg|Neu)$')
WINDOW w AS (PARTITION BY ticker, feature ORDER BY quarter)
QUALIFY quarter = max(quarter) OVER ()
