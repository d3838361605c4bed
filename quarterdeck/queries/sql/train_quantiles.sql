SELECT feature, count(value) AS n_values, quantile_cont(value, 0.01) AS q01,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.99) AS q99
FROM (
    SELECT feature, if(split = 'train', value, NULL) AS value
    FROM feature_values JOIN outperform_targets USING (ticker, quarter)
)
GROUP BY feature
