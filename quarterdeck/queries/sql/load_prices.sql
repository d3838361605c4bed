SELECT line_no, upper(t.clean) AS ticker, b.instant AS ts, c.number AS close, v.number AS volume
FROM price_bars
JOIN read_texts t ON t.raw = ticker AND t.clean IS NOT NULL
JOIN read_texts b ON b.raw = bar_time AND b.instant IS NOT NULL
JOIN read_texts c ON c.raw = close_price AND c.number IS NOT NULL
LEFT JOIN read_texts v ON v.raw = volume
