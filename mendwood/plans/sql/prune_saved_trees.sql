WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT model_id, tree_no, node_no, node_gender, n_rows, n_rows - n_correct AS own_errors,
           feature IS NULL AS was_leaf, length(bin(node_no)) AS depth
    FROM {{saved_node_traffic}} JOIN model_nodes USING (model_id, tree_no, node_no) JOIN model_catalog USING (model_id)
    WHERE model_kind = 'tree'
), upward AS (
    SELECT model_id, tree_no, node_no, depth, own_errors AS n_errors
    FROM nodes WHERE depth = (SELECT max(depth) FROM nodes)
    UNION ALL
    SELECT n.model_id, n.tree_no, n.node_no, n.depth, least(n.own_errors, sum(child.n_errors))::BIGINT
    FROM nodes n
    LEFT JOIN upward child ON (child.model_id, child.tree_no, child.node_no // 2) = (n.model_id, n.tree_no, n.node_no)
         AND NOT n.was_leaf
    WHERE n.depth + 1 IN (SELECT depth FROM upward)
    GROUP BY n.model_id, n.tree_no, n.node_no, n.depth, n.own_errors
), judged AS MATERIALIZED (
    SELECT model_id, tree_no, node_no, own_errors = n_errors AS is_leaf, node_gender, n_rows, n_errors
    FROM nodes JOIN upward USING (model_id, tree_no, node_no)
), remaining AS (
    SELECT * FROM judged WHERE node_no = 1
    UNION ALL
    SELECT j.* FROM judged j
    JOIN remaining parent ON (j.model_id, j.tree_no, j.node_no // 2) = (parent.model_id, parent.tree_no, parent.node_no)
    WHERE NOT parent.is_leaf
)
SELECT * FROM remaining
