SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY ts, line_no)::INTEGER AS bar_no,
       ts, close, coalesce(volume, 0) AS volume
FROM (
    SELECT * FROM load_prices
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, line_no DESC) <= 1260
)
