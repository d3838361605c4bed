WITH numbered AS (
    SELECT ticker, quarter, dense_rank() OVER (ORDER BY quarter) - 1 AS quarter_no,
           count(DISTINCT quarter) OVER () AS n
    FROM outperform_targets
    WHERE split = 'train'
)
SELECT fold, ticker, quarter,
       if(quarter_no < n - (4 - fold) * (n // 5), 'fit', 'validate') AS fold_role
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM numbered)
WHERE n >= 5 AND quarter_no < n - (3 - fold) * (n // 5)
