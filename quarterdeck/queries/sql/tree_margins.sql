-- Every panel row walked down every saved tree.
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, weight, generate_subscripts(nodes, 1) - 1 AS pos,
           unnest(nodes, recursive := true)
    FROM saved_trees
), walk AS (
    SELECT ticker, quarter, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS pos
    FROM outperform_targets
    UNION ALL
    SELECT ticker, quarter, tree_id, if(coalesce(prepared, 0) <= threshold, left_pos, right_pos)
    FROM walk
    JOIN tree_nodes USING (tree_id, pos)
    LEFT JOIN model_inputs USING (ticker, quarter, feature)
    WHERE feature IS NOT NULL
)
SELECT ticker, quarter, sum(weight * leaf_value ORDER BY tree_id) AS margin
FROM walk JOIN tree_nodes USING (tree_id, pos)
WHERE feature IS NULL
GROUP BY ALL
