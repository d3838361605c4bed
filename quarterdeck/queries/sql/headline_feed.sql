SELECT line_no, labeller, ticker,
       row_number() OVER (
           PARTITION BY labeller, ticker
           ORDER BY ts DESC,
                    CASE coalesce(sentiment, 'neutral') WHEN 'negative' THEN 1
                         WHEN 'positive' THEN 2 WHEN 'neutral' THEN 3 ELSE 4 END,
                    line_no) AS feed_pos,
       ts::DATE AS shown_date, coalesce(title, url, '(untitled)') AS shown_title,
       coalesce(sentiment, 'neutral') AS sentiment
FROM canonical_headlines
