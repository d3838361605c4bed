SELECT ticker, last_day(date_trunc('quarter', period_end) + INTERVAL 2 MONTH) AS quarter,
       arg_max(val, period_end) FILTER (measure = 'assets') AS assets,
       arg_max(val, period_end) FILTER (measure = 'liabilities') AS liabilities,
       arg_max(val, period_end) FILTER (measure = 'net_income') AS net_income,
       arg_max(val, period_end) FILTER (measure = 'shares_main') AS shares_main,
       arg_max(val, period_end) FILTER (measure = 'shares_alt') AS shares_alt,
       arg_max(val, period_end) FILTER (measure = 'capex_paid') AS capex_paid,
       arg_max(val, period_end) FILTER (measure = 'capex_unpaid') AS capex_unpaid,
       coalesce(shares_main, shares_alt) AS shares_outstanding
FROM latest_filings
GROUP BY 1, 2
