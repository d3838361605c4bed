-- Every raw text that gets trimmed, beside its trimmed form; null if that is blank.
SELECT raw,
       nullif(regexp_replace(raw, '^[\pZ\t-\r\x85\x{FEFF}]+|[\pZ\t-\r\x85\x{FEFF}]+$', '', 'g'), '')
           AS clean
FROM (
    SELECT unnest([ticker, bar_time, close_price, volume]) FROM price_bars
    UNION SELECT unnest([ticker, fact_label, val, period_start, period_end, filed])
        FROM filing_facts
    UNION SELECT unnest([ticker, published, title, url, sentiment]) FROM labelled_headlines
    UNION SELECT unnest([symbol, security_name]) FROM listings
) AS texts(raw)
