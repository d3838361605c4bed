SELECT DISTINCT *
FROM (
    SELECT headline_id, generate_subscripts(class_scores, 1) AS pos,
           unnest(class_scores, recursive := true)
    FROM title_scores
)
WHERE class_name IS NOT NULL AND isfinite(score)
