SELECT run_tag, news_source, model_name, ticker, quarter, split, score, next_excess_ret, y_outperf
FROM current_forecasts JOIN outperform_targets USING (ticker, quarter)
WHERE isfinite(score) AND y_outperf IS NOT NULL
