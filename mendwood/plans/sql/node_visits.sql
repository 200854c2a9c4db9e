-- Every node that each of the rows `walkers`, with their term `counts`, passes in every saved tree.
WITH RECURSIVE numbers AS MATERIALIZED (
    SELECT row_id, feature, -1 AS bucket_no, value
    FROM (SELECT row_id, COLUMNS('_color$|^fav_number$|^tweet_count$|_created_')::DOUBLE FROM walkers)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT row_id, text_column, bucket_no, term_count FROM counts
), visits AS (
    SELECT row_id, user_timezone, unnest((SELECT list({model_id: model_id, tree_no: tree_no, node_no: node_no})
                                          FROM model_nodes WHERE node_no = 1), recursive := true)
    FROM walkers
    UNION ALL
    SELECT v.row_id, v.user_timezone, v.model_id, v.tree_no, 2 * v.node_no + CASE
               WHEN n.feature = 'user_timezone' AND list_contains(n.left_zones, v.user_timezone) THEN 0
               WHEN n.feature <> 'user_timezone' AND coalesce(x.value, 0) <= n.threshold THEN 0 ELSE 1 END
    FROM visits v
    JOIN model_nodes n USING (model_id, tree_no, node_no)
    LEFT JOIN numbers x ON x.row_id = v.row_id AND x.feature = n.feature
         AND x.bucket_no = CASE WHEN n.feature IN ('text', 'description') THEN n.bucket_no ELSE -1 END
    WHERE n.feature IS NOT NULL
)
SELECT row_id, model_id, tree_no, node_no FROM visits
