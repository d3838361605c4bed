SELECT run_tag, news_source, model_name, quarter, side,
       len(held)::INTEGER AS n_held,
       len([t FOR t IN held IF NOT list_contains(earlier, t)])::INTEGER AS n_entered,
       len([t FOR t IN earlier IF NOT list_contains(held, t)])::INTEGER AS n_left,
       traded, gross_return,
       gross_return - 0.001 * traded AS net_return,
       product(1 + net_return) OVER (
           PARTITION BY run_tag, news_source, model_name, side ORDER BY quarter) - 1 AS cum_net_return
FROM (
    SELECT *, list_sum([
               abs(list_contains(held, t)::INTEGER / len(held)
                   - list_contains(earlier, t)::INTEGER / greatest(len(earlier), 1))
               FOR t IN list_distinct(held || earlier)]) AS traded
    FROM (
        SELECT run_tag, news_source, model_name, quarter, side, list(ticker) AS held,
               coalesce(lag(list(ticker)) OVER (
                   PARTITION BY run_tag, news_source, model_name, side ORDER BY quarter), []) AS earlier,
               avg(if(side = 'long', next_excess_ret, -next_excess_ret)) AS gross_return
        FROM quarterly_top_bottom
        GROUP BY run_tag, news_source, model_name, quarter, side))
