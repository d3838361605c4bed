SELECT ticker, quarter,
       max(known_val) FILTER (measure = 'assets') AS assets,
       max(known_val) FILTER (measure = 'liabilities') AS liabilities,
       max(known_val) FILTER (measure = 'net_income') AS net_income,
       max(known_val) FILTER (measure = 'capex_paid') AS capex_paid,
       max(known_val) FILTER (measure = 'capex_unpaid') AS capex_unpaid,
       coalesce(max(known_val) FILTER (measure = 'shares_main'),
                max(known_val) FILTER (measure = 'shares_alt')) AS shares_outstanding
FROM point_in_time_fundamentals
GROUP BY 1, 2
