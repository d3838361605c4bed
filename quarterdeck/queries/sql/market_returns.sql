SELECT quarter, avg(q_ret) AS mkt_ret, count(*) AS n_tickers FROM quarterly_bars GROUP BY quarter
