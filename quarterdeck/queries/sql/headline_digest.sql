SELECT labeller, ticker, n_positive, n_negative, n_neutral, titles[1] AS newest_title,
       times[1] AS newest_ts, titles[2] AS second_title, times[2] AS second_ts
FROM (
    SELECT labeller, ticker,
           count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative,
           count(*) FILTER (sentiment = 'neutral' OR sentiment IS NULL) AS n_neutral,
           list(coalesce(title, url, '(untitled)') ORDER BY ts DESC, line_no) AS titles,
           list(ts ORDER BY ts DESC) AS times
    FROM canonical_headlines
    GROUP BY ALL
)
