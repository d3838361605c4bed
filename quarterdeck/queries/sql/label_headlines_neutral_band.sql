SELECT headlines.*,
       CASE WHEN binary_score IS NULL OR NOT isfinite(binary_score) THEN NULL
            WHEN abs(binary_score - 0.5) <= 0.06 THEN 'neutral'
            WHEN upper(binary_label) = 'POSITIVE' THEN 'positive'
            ELSE 'negative' END AS sentiment
FROM headlines
LEFT JOIN (SELECT DISTINCT headline_id, binary_label, binary_score FROM title_scores)
    USING (headline_id)
