SELECT headlines.*,
       CASE WHEN p_neutral >= 0.55 AND p_neutral - greatest(p_positive, p_negative) >= 0.12
                THEN 'neutral'
            WHEN p_positive >= p_negative THEN 'positive'
            WHEN p_positive < p_negative THEN 'negative' END AS sentiment
FROM headlines LEFT JOIN class_probabilities USING (headline_id)
