SELECT run_tag, news_source, model_name, quarter, side,
       row_number() OVER (
           PARTITION BY run_tag, news_source, model_name, quarter, side
           ORDER BY if(side = 'long', -score, score), ticker)::INTEGER AS pick_rank,
       ticker, score, next_excess_ret
FROM (SELECT *, unnest(['long', 'short']) AS side FROM forecast_outcomes WHERE split = 'test')
QUALIFY pick_rank <= 20
