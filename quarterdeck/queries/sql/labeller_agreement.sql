WITH first_labels AS (
    SELECT labeller, title, url, arg_min(sentiment, line_no) AS sentiment
    FROM load_labelled_headlines
    WHERE title || url IS NOT NULL AND sentiment IN ('positive', 'neutral', 'negative')
    GROUP BY ALL
), met AS (
    SELECT a.labeller AS labeller_a, b.labeller AS labeller_b, a.sentiment AS sentiment_a,
           b.sentiment AS sentiment_b, count(*) AS n
    FROM first_labels a JOIN first_labels b USING (title, url)
    WHERE a.labeller < b.labeller
    GROUP BY ALL
), cells AS (
    SELECT labeller_a, labeller_b, sentiment_a, sentiment_b, coalesce(n, 0) AS n_stories,
           sum(n) OVER (PARTITION BY labeller_a, labeller_b)::BIGINT AS n_shared,
           sum(n_stories) OVER (PARTITION BY labeller_a, labeller_b, sentiment_a) AS n_a,
           sum(n_stories) OVER (PARTITION BY labeller_a, labeller_b, sentiment_b) AS n_b
    FROM (SELECT DISTINCT labeller_a, labeller_b FROM met)
    CROSS JOIN unnest(['positive', 'neutral', 'negative']) AS a(sentiment_a)
    CROSS JOIN unnest(['positive', 'neutral', 'negative']) AS b(sentiment_b)
    LEFT JOIN met USING (labeller_a, labeller_b, sentiment_a, sentiment_b)
), diagonals AS (
    SELECT labeller_a, labeller_b, sum(n_stories / n_shared) AS agreement,
           sum((n_a / n_shared) * (n_b / n_shared)) AS by_chance
    FROM cells WHERE sentiment_a = sentiment_b GROUP BY ALL
)
SELECT labeller_a, labeller_b, sentiment_a, sentiment_b, n_stories, n_shared, agreement,
       (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM cells JOIN diagonals USING (labeller_a, labeller_b)
