SELECT line_no, ticker, ts, title, url, sentiment
FROM canonical_headlines
WHERE labeller = 'alder' AND ticker IN (
    SELECT translate(upper(regexp_replace(ticker, '[\pZ\t-\r\x85\x{FEFF}]', '', 'g')), '-/', '..')
    FROM select_picks)
