SELECT line_no, ticker, ts,
       close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY ts, line_no), 0) - 1 AS ret_d,
       close * volume AS dollar_vol
FROM load_prices
