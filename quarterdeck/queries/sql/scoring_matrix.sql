SELECT ticker, quarter, map(list(feature), list(prepared)) AS features
FROM model_inputs
WHERE is_latest
GROUP BY ALL
