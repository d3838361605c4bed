SELECT headline_id, compound,
       CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM lexicon_scores
