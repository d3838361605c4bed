-- Every panel value, clipped and filled by the statistics of the history.
SELECT ticker, quarter, quarter = max(quarter) OVER () AS is_latest, feature,
       CASE WHEN value IS NULL THEN coalesce(q50, 0) WHEN value < q01 THEN q01
            WHEN value > q99 THEN q99 ELSE value END AS prepared
FROM feature_values LEFT JOIN history_quantiles USING (feature)
