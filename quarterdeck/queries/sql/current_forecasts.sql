SELECT * EXCLUDE (quarter_end), quarter_end AS quarter
FROM forecasts
QUALIFY forecast_id = max(forecast_id)
    OVER (PARTITION BY run_tag, news_source, model_name, ticker, quarter_end)
