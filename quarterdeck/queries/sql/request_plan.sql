WITH steps AS (
    SELECT ticker,
           unnest(generate_series(DATE '2006-01-01', DATE '2022-09-20', INTERVAL 3 MONTH)) AS step
    FROM (SELECT DISTINCT ticker FROM load_symbols)
)
SELECT ticker, step::DATE AS window_start,
       least((step + INTERVAL 3 MONTH)::DATE, DATE '2022-09-21') AS window_end,
       ticker || ' after:' || window_start || ' before:' || window_end AS search_text,
       'https://news.feedhub.example/rss/search?q=' || replace(url_encode(search_text), '%20', '+')
           || '&hl=en-US&gl=US&ceid=US:en' AS request_url
FROM steps
