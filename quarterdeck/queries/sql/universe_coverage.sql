WITH sightings AS (
    SELECT 'symbol' AS kind, ticker, NULL::DATE AS quarter FROM load_symbols
    UNION ALL SELECT 'bars', ticker, quarter FROM quarterly_bars
    UNION ALL SELECT 'panel', ticker, quarter FROM quarterly_fundamentals
    UNION ALL
    SELECT 'headline', ticker, last_day(date_trunc('quarter', ts) + INTERVAL 2 MONTH)
    FROM load_labelled_headlines WHERE labeller = 'alder'
), named AS (
    SELECT *,
           translate(upper(regexp_replace(ticker, '[\pZ\t-\r\x85\x{FEFF}]', '', 'g')), '-/', '..')
               AS stock
    FROM sightings
), marked AS (
    SELECT *,
           bool_or(kind = 'panel') OVER (PARTITION BY ticker, quarter) AS spelling_has_row,
           bool_or(kind = 'panel') OVER (PARTITION BY stock, quarter) AS stock_has_row,
           quarter = (SELECT max(quarter) FROM quarterly_fundamentals) AS is_latest
    FROM named
)
SELECT stock AS ticker, list_sort(list(DISTINCT ticker)) AS spellings,
       bool_or(kind = 'symbol') AS listed,
       count(DISTINCT quarter) FILTER (kind = 'bars') AS n_price_quarters,
       count(DISTINCT quarter) FILTER (kind = 'panel') AS n_panel_quarters,
       max(quarter) FILTER (kind = 'panel') AS last_panel_quarter,
       count(*) FILTER (kind = 'headline') AS n_headlines,
       count(*) FILTER (kind = 'headline' AND spelling_has_row) AS n_headlines_used,
       count(*) FILTER (kind = 'headline' AND stock_has_row AND NOT spelling_has_row)
           AS n_lost_to_spelling,
       CASE WHEN n_panel_quarters = 0 THEN 'no_facts'
            WHEN count(*) FILTER (kind = 'panel' AND is_latest) = 0 THEN 'stale'
            WHEN count(*) FILTER (kind = 'bars' AND is_latest AND spelling_has_row) > 0 THEN 'scored'
            ELSE 'scored_unpriced' END AS status
FROM marked
GROUP BY stock
