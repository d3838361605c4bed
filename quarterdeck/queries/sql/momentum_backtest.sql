WITH ahead AS (
    SELECT *, lead(excess_ret) OVER (PARTITION BY ticker ORDER BY quarter) AS next_ret
    FROM excess_returns
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY quarter ORDER BY excess_ret DESC, ticker) AS from_top,
           row_number() OVER (PARTITION BY quarter ORDER BY excess_ret, ticker) AS from_bottom
    FROM ahead
    WHERE excess_ret IS NOT NULL AND next_ret IS NOT NULL
)
SELECT quarter, count(*) AS n_stocks,
       avg(next_ret) FILTER (from_top <= 20) AS long_excess,
       avg(next_ret) FILTER (from_bottom <= 20) AS short_excess,
       long_excess - short_excess AS long_short,
       product(1 + long_excess) OVER (ORDER BY quarter) - 1 AS cum_long_only,
       product(1 + long_short) OVER (ORDER BY quarter) - 1 AS cum_long_short
FROM ranked
GROUP BY quarter
