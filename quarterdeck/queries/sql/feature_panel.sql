SELECT ticker, quarter, map(list(feature), list(value)) AS features, next_excess_ret, y_outperf
FROM feature_values JOIN outperform_targets USING (ticker, quarter)
GROUP BY ALL
