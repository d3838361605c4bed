SELECT ticker, quarter, p_outperf, quarter AS CurQuarter, prior_quarter AS PrevQuarter,
       map(list(metric || suffix), list(value)) AS metric_values
FROM (
    SELECT *, unnest(['_cur', '_prev', '_qoq', '', '_pctchg_qoq']) AS suffix,
           unnest([cur, prev, qoq, cur, qoq]) AS value
    FROM latest_against_prior
)
JOIN score_saved_trees USING (ticker, quarter)
GROUP BY ALL
