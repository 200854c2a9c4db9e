WITH decoded AS (
    SELECT row_id, list_transform([link_color, sidebar_color], lambda code: TRY_CAST(
               CASE WHEN code LIKE '-%' THEN -1 ELSE 1 END
               * TRY_CAST('0x' || nullif(regexp_extract(code, '^[+-]?0*([0-9A-Fa-f]{1,8})$', 1), '')
                   AS BIGINT) AS INT)) AS colors
    FROM raw_profiles
)
SELECT row_id, coalesce(colors[1], 0) AS link_color, coalesce(colors[2], 0) AS sidebar_color,
       colors[1] IS NOT NULL AS link_valid, colors[2] IS NOT NULL AS sidebar_valid
FROM decoded
