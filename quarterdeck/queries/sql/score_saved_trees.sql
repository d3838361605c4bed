SELECT ticker, quarter, margin, 1 / (1 + exp(-margin)) AS p_outperf
FROM tree_margins
QUALIFY quarter = max(quarter) OVER ()
