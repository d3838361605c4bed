SELECT ticker, quarter, split, y_outperf, map(list(feature), list(prepared)) AS features
FROM prepared_values
GROUP BY ALL
