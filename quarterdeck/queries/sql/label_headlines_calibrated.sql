SELECT headlines.*,
       CASE WHEN p_neutral >= 0.78 AND p_neutral - greatest(p_positive, p_negative) >= 0.25
                THEN 'neutral'
            WHEN greatest(p_positive, p_negative) < 0.45 AND abs(p_positive - p_negative) < 0.06
                 AND abs(compound) >= 0.08 THEN if(compound > 0, 'positive', 'negative')
            WHEN p_positive >= p_negative THEN 'positive'
            WHEN p_positive < p_negative THEN 'negative' END AS sentiment
FROM headlines
JOIN lexicon_scores USING (headline_id)
LEFT JOIN class_probabilities USING (headline_id)
