SELECT labeller, class_name AS sentiment, count(*) FILTER (given = class_name) AS n_headlines,
       coalesce((100000 * n_headlines // nullif(count(given), 0) + 5) // 10, 0) / 100 AS percent
FROM (
    SELECT labeller, sentiment AS given, unnest(['positive', 'neutral', 'negative']) AS class_name
    FROM load_labelled_headlines
)
GROUP BY labeller, class_name
