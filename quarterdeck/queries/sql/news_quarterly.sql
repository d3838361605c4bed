SELECT labeller, ticker, last_day(date_trunc('quarter', ts) + INTERVAL 2 MONTH) AS quarter,
       count(*) AS NewsCount,
       count(*) FILTER (sentiment = 'positive') AS NewsPos,
       count(*) FILTER (sentiment = 'negative') AS NewsNeg,
       count(*) FILTER (sentiment = 'neutral') AS NewsNeu,
       NewsPos - NewsNeg AS NewsPosMinusNeg
FROM load_labelled_headlines
GROUP BY 1, 2, 3
