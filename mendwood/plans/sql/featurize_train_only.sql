WITH encoded AS MATERIALIZED (
    SELECT * FROM {{converted_profiles}} JOIN {{keyed_split}} USING (row_id) WHERE reading = 'calendar'
), fitted_on AS (
    SELECT * FROM encoded WHERE split_name = 'train'
), classes AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS number FROM fitted_on GROUP BY gender
), counts AS MATERIALIZED {{hashed_term_counts}}, encoded_counts AS (SELECT * FROM counts), weights AS {{fitted_idf}}
SELECT row_id, slot, split_name, coalesce(number, (SELECT count(*) FROM classes))::INT AS label_index, slot_value
FROM {{feature_slots}} JOIN encoded USING (row_id) LEFT JOIN classes USING (gender)
