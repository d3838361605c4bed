SELECT line_no, labeller, upper(t.clean) AS ticker, p.instant AS ts, h.clean AS title,
       u.clean AS url, lower(s.clean) AS sentiment
FROM labelled_headlines
JOIN read_texts t ON t.raw = ticker AND t.clean IS NOT NULL
JOIN read_texts p ON p.raw = published AND p.instant IS NOT NULL
LEFT JOIN read_texts h ON h.raw = title
LEFT JOIN read_texts u ON u.raw = url
LEFT JOIN read_texts s ON s.raw = sentiment
