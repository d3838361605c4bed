SELECT headline_id,
       coalesce(arg_max(score, pos)
           FILTER (upper(class_name) IN ('LABEL_0', 'NEG', 'NEGATIVE')), 0) AS p_negative,
       coalesce(arg_max(score, pos)
           FILTER (upper(class_name) IN ('LABEL_1', 'NEU', 'NEUTRAL')), 0) AS p_neutral,
       coalesce(arg_max(score, pos)
           FILTER (upper(class_name) IN ('LABEL_2', 'POS', 'POSITIVE')), 0) AS p_positive
FROM usable_class_scores
GROUP BY headline_id
