SELECT bars.*, excess_ret FROM quarterly_bars bars JOIN excess_returns USING (ticker, quarter)
