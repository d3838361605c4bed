WITH checked AS (
    SELECT 'filing_facts' AS table_name, line_no, false AS row_dropped,
           unnest(['ticker', 'fact_label', 'val', 'period_end', 'filed']) AS column_name,
           unnest([ticker, fact_label, val, period_end, filed]) AS raw_value
    FROM filing_facts
    UNION ALL
    SELECT 'price_bars', line_no, line_no NOT IN (SELECT line_no FROM load_prices),
           unnest(['ticker', 'bar_time', 'close_price', 'volume']),
           unnest([ticker, bar_time, close_price, volume])
    FROM price_bars
    UNION ALL
    SELECT 'labelled_headlines', line_no,
           line_no NOT IN (SELECT line_no FROM load_labelled_headlines),
           unnest(['ticker', 'published', 'sentiment']), unnest([ticker, published, sentiment])
    FROM labelled_headlines
)
SELECT table_name, line_no, column_name,
       CASE WHEN clean IS NULL THEN 'blank'
            WHEN column_name IN ('val', 'close_price', 'volume') AND number IS NULL
              OR column_name IN ('period_end', 'filed', 'bar_time', 'published') AND instant IS NULL
            THEN 'unreadable'
            WHEN column_name = 'sentiment'
             AND lower(clean) NOT IN ('positive', 'neutral', 'negative') THEN 'unknown'
       END AS problem,
       raw_value, row_dropped
FROM checked LEFT JOIN read_texts ON raw = raw_value
WHERE problem IS NOT NULL
