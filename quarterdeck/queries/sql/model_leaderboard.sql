WITH accuracies AS (
    SELECT run_tag, news_source, model_name, split,
           avg(((score >= 0.5)::INTEGER = y_outperf)::INTEGER) AS acc
    FROM forecast_outcomes
    GROUP BY ALL
), fits AS (
    SELECT run_tag, news_source, model_name,
           max(auc) FILTER (split = 'train') AS auc_train,
           max(auc) FILTER (split = 'test') AS auc_test,
           max(ap) FILTER (split = 'train') AS ap_train,
           max(ap) FILTER (split = 'test') AS ap_test,
           max(acc) FILTER (split = 'train') AS acc_train,
           max(acc) FILTER (split = 'test') AS acc_test
    FROM roc_auc NATURAL JOIN average_precision NATURAL JOIN accuracies
    GROUP BY ALL
), ends AS (
    SELECT run_tag, news_source, model_name, arg_max(cum_long_only, quarter) AS cum_long_only_end,
           arg_max(cum_long_short, quarter) AS cum_long_short_end
    FROM portfolio_returns
    GROUP BY ALL
)
SELECT fits.*, hits.precision_at_k, avg_next_excess, cum_long_only_end, cum_long_short_end,
       row_number() OVER (
           PARTITION BY run_tag, news_source
           ORDER BY hits.precision_at_k DESC, auc_test DESC, ap_test DESC, model_name
       )::INTEGER AS model_rank
FROM fits NATURAL LEFT JOIN precision_at_k hits NATURAL LEFT JOIN ends
