SELECT gender, (row_number() OVER (ORDER BY count(*) DESC, gender) - 1)::INT AS label_index, count(*) AS n_rows
FROM {{clean_profiles}}
GROUP BY gender
