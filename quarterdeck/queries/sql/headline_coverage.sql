SELECT labeller, count(*) AS n_headlines, count(DISTINCT ticker) AS n_tickers
FROM canonical_headlines
GROUP BY labeller
