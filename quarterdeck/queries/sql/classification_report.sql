WITH classes AS (
    SELECT run_tag, news_source, model_name, split, class_name,
           count(*) FILTER (target_class = class_name) AS support,
           count(*) FILTER (target_class = pred_class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (pred_class = class_name), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT *, unnest(list_distinct([target_class, pred_class])) AS class_name
        FROM five_class_outcomes
    )
    GROUP BY 1, 2, 3, 4, 5
), lines AS (
    SELECT *, sum(correct) OVER w / sum(support) OVER w AS overall,
           unnest([class_name, 'macro avg', 'weighted avg']) AS line,
           unnest([1, 1, support]) AS weight
    FROM classes
    WINDOW w AS (PARTITION BY run_tag, news_source, model_name, split)
)
SELECT run_tag, news_source, model_name, split, line AS class_name,
       weighted_avg(p, weight) AS class_precision, weighted_avg(r, weight) AS class_recall,
       weighted_avg(f, weight) AS f1, sum(support)::BIGINT AS support, max(overall) AS accuracy
FROM lines
GROUP BY 1, 2, 3, 4, line
