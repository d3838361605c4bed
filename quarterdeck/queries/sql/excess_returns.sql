SELECT ticker, quarter, q_ret, mkt_ret, n_tickers, q_ret - mkt_ret AS excess_ret
FROM quarterly_bars JOIN market_returns USING (quarter)
