SELECT ticker, quarter, split, next_excess_ret,
       CASE WHEN next_excess_ret <= cuts[1] THEN 'High Excess Loss'
            WHEN next_excess_ret <= cuts[2] THEN 'Excess Loss'
            WHEN next_excess_ret <= cuts[3] THEN 'Neutral'
            WHEN next_excess_ret <= cuts[4] THEN 'Excess Return'
            ELSE 'High Excess Return' END AS target_class
FROM (
    SELECT *, (SELECT quantile_cont(next_excess_ret, [0.2, 0.4, 0.6, 0.8])
               FROM outperform_targets WHERE split = 'train') AS cuts
    FROM outperform_targets
    WHERE split IS NOT NULL
)
