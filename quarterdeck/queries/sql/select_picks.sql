SELECT side,
       row_number() OVER (
           PARTITION BY side ORDER BY round(p_outperf, 12) * if(side = 'long', -1, 1), ticker
       )::INTEGER AS pick_rank,
       ticker, quarter, p_outperf AS prob
FROM (SELECT *, unnest(['long', 'short']) AS side FROM score_saved_trees)
QUALIFY pick_rank <= 20
