SELECT run_tag, model_name, news_source, count(*) OVER w AS n_sources, precision_at_k, auc_test,
       ap_test, acc_test, cum_long_only_end, cum_long_short_end
FROM model_leaderboard
WINDOW w AS (PARTITION BY run_tag, model_name)
QUALIFY row_number()
    OVER (w ORDER BY precision_at_k DESC, auc_test DESC, ap_test DESC, news_source) = 1
