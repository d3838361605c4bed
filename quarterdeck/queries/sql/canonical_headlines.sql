SELECT * REPLACE (
    translate(upper(regexp_replace(ticker, '[\pZ\t-\r\x85\x{FEFF}]', '', 'g')), '-/', '..')
        AS ticker)
FROM load_labelled_headlines
