SELECT ticker, quarter, split, y_outperf, feature,
       CASE WHEN value IS NULL THEN q50 WHEN value < q01 THEN q01 WHEN value > q99 THEN q99
            ELSE value END AS prepared
FROM feature_values
JOIN outperform_targets USING (ticker, quarter)
JOIN train_quantiles USING (feature)
WHERE split IS NOT NULL
