WITH entries AS (
    SELECT run_tag, news_source, model_name, ticker, quarter,
           generate_subscripts(class_probs, 1) AS pos, unnest(class_probs, recursive := true)
    FROM current_forecasts
), classes AS (
    SELECT * EXCLUDE (pos, prob), arg_max(prob, pos) AS chance
    FROM entries SEMI JOIN return_class_names USING (class_name)
    WHERE isfinite(prob)
    GROUP BY ALL
)
SELECT run_tag, news_source, model_name, ticker, quarter, split, target_class,
       first(class_name ORDER BY chance DESC, class_name) AS pred_class,
       coalesce(sum(chance) FILTER (class_name LIKE '%Return'), 0) AS p_outperf
FROM classes JOIN return_classes USING (ticker, quarter)
GROUP BY ALL
