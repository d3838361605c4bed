-- The labelled rows before the latest quarter.
SELECT ticker, quarter, y_outperf
FROM outperform_targets
WHERE y_outperf IS NOT NULL AND quarter < (SELECT max(quarter) FROM outperform_targets)
