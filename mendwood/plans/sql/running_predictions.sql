-- What the first n_trees trees of each saved model predict for each of the rows `walkers`.
WITH shares AS (
    SELECT row_id, model_id, tree_no, generate_subscripts(class_counts, 1) AS place,
           unnest(class_counts) / list_sum(class_counts) AS share
    FROM {{node_visits}} JOIN model_nodes USING (model_id, tree_no, node_no)
    WHERE feature IS NULL
), running AS (
    SELECT row_id, model_id, place, count(*) OVER so_far AS n_trees, avg(share) OVER so_far AS probability
    FROM shares WINDOW so_far AS (PARTITION BY row_id, model_id, place ORDER BY tree_no)
), best AS (
    SELECT * FROM running QUALIFY probability >= max(probability) OVER (PARTITION BY row_id, model_id, n_trees) - 1e-9
)
SELECT model_id, model_kind, row_id, n_trees::INT AS n_trees, (min(place) - 1)::INT AS predicted_index,
       any_value(class_names)[min(place)] AS predicted_gender, arg_min(probability, place) AS confidence
FROM best LEFT JOIN model_catalog USING (model_id)
GROUP BY model_id, model_kind, row_id, n_trees
