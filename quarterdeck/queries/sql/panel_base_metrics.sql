SELECT ticker, quarter,
       last_close * shares_outstanding / nullif(assets - liabilities, 0) AS PB,
       CASE WHEN net_income > 0 THEN last_close * shares_outstanding / net_income END AS PE,
       assets - liabilities AS BookValue,
       coalesce(capex_paid, 0) + coalesce(capex_unpaid, 0) AS CapEx,
       liabilities AS TotalLiabilities,
       excess_ret AS RelativeReturn,
       ret_vol_q, sum_volume, avg_volume, vol_vol_q, dollar_vol_mean, dollar_vol_sum,
       sum_volume / nullif(shares_outstanding, 0) AS Turnover,
       NewsCount::DOUBLE AS NewsCount, NewsPosMinusNeg::DOUBLE AS NewsPosMinusNeg,
       NewsPos::DOUBLE AS NewsPos, NewsNeg::DOUBLE AS NewsNeg, NewsNeu::DOUBLE AS NewsNeu
FROM quarterly_fundamentals
LEFT JOIN bars_with_excess_return USING (ticker, quarter)
LEFT JOIN (SELECT * FROM news_quarterly WHERE labeller = 'alder') USING (ticker, quarter)
