WITH walkers AS MATERIALIZED {{clean_profiles}}, counts AS {{hashed_term_counts}}, nodes AS (
    SELECT *, class_names[list_position(class_counts, list_max(class_counts))] AS node_gender
    FROM model_nodes LEFT JOIN model_catalog USING (model_id)
)
SELECT model_id, tree_no, node_no, node_gender, count(row_id) AS n_rows,
       count(*) FILTER (WHERE gender = node_gender) AS n_correct
FROM nodes LEFT JOIN (SELECT * FROM {{node_visits}} JOIN walkers USING (row_id)) USING (model_id, tree_no, node_no)
GROUP BY ALL
