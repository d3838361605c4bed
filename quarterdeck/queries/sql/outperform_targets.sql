SELECT ticker, quarter, excess_ret,
       lead(excess_ret) OVER (PARTITION BY ticker ORDER BY quarter) AS next_excess_ret,
       (next_excess_ret > 0)::INTEGER AS y_outperf,
       CASE WHEN y_outperf IS NULL THEN NULL
            WHEN quarter <= DATE '2020-12-31' THEN 'train' ELSE 'test' END AS split
FROM quarterly_fundamentals LEFT JOIN excess_returns USING (ticker, quarter)
