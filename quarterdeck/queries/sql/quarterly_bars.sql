SELECT ticker, last_day(date_trunc('quarter', ts) + INTERVAL 2 MONTH) AS quarter,
       count(*) AS n_days,
       first(close ORDER BY ts, line_no) AS first_close,
       last(close ORDER BY ts, line_no) AS last_close,
       last_close / nullif(first_close, 0) - 1 AS q_ret,
       stddev_samp(ret_d) AS ret_vol_q,
       coalesce(sum(volume), 0) AS sum_volume,
       avg(volume) AS avg_volume,
       stddev_samp(volume) AS vol_vol_q,
       coalesce(sum(dollar_vol), 0) AS dollar_vol_sum,
       avg(dollar_vol) AS dollar_vol_mean
FROM load_prices JOIN daily_returns USING (line_no, ticker, ts)
GROUP BY 1, 2
