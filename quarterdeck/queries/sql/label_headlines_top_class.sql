SELECT headlines.*,
       CASE class_name WHEN 'LABEL_0' THEN 'negative' WHEN 'LABEL_1' THEN 'neutral'
            WHEN 'LABEL_2' THEN 'positive' ELSE lower(class_name) END AS sentiment
FROM headlines
LEFT JOIN (
    SELECT * FROM usable_class_scores
    QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY score DESC, pos) = 1
) USING (headline_id)
