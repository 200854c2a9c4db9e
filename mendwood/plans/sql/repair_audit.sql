WITH lines AS (
    SELECT *, width >= 26 AND n_lines = 1 AS is_whole, width >= 26 AND n_lines > 1 AS ends_join FROM {{line_fragments}}
), runs AS (
    SELECT *, place - coalesce(max(place) FILTER (WHERE is_whole) OVER (PARTITION BY file_id ORDER BY place), 0) AS run
    FROM lines
)
SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (WHERE is_whole) AS n_whole,
       count(*) FILTER (WHERE ends_join) AS n_joined,
       coalesce(sum(runs.n_lines) FILTER (WHERE ends_join), 0)::BIGINT AS n_joined_lines,
       count(*) - n_whole - n_joined_lines AS n_lost_lines,
       count(*) FILTER (WHERE width > 26) AS n_wide,
       max(run) AS longest_short_run
FROM runs GROUP BY file_id
