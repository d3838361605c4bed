SELECT feature, quantile_cont(value, 0.01) AS q01, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.99) AS q99
FROM feature_values JOIN history_rows USING (ticker, quarter)
GROUP BY feature
