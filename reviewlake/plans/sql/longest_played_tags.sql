-- The ten tags with the highest mean rounded playtime.
WITH parsed AS (
  SELECT line_no,
         json_type(line, '$.app_id') AS id_type,
         json_extract_string(line, '$.app_id') AS id_text,
         json_exists(line, '$.app_id') AS has_id,
         json_exists(line, '$.tags') AS has_tags,
         json_type(line, '$.tags') AS tags_type,
         line
  FROM games_metadata
), usable AS (
  SELECT line_no,
         CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN CAST(id_text AS BIGINT)
              WHEN id_type = 'DOUBLE' THEN CAST(trunc(CAST(id_text AS DOUBLE)) AS BIGINT)
              WHEN id_type = 'BOOLEAN' THEN CASE WHEN id_text = 'true' THEN 1 ELSE 0 END
              WHEN id_type = 'VARCHAR' AND regexp_full_match(trim(id_text), '[+-]?[0-9]+')
                   THEN CAST(trim(id_text) AS BIGINT)
         END AS app_id,
         CASE WHEN tags_type = 'ARRAY' THEN CAST(json_extract(line, '$.tags') AS VARCHAR[])
              ELSE CAST([] AS VARCHAR[]) END AS tags
  FROM parsed WHERE has_id AND has_tags
), staged AS (
  SELECT app_id, arg_min(tags, line_no) AS tags FROM usable WHERE app_id IS NOT NULL GROUP BY app_id
), per_game AS (
  SELECT app_id, avg(round_even(CASE WHEN isnan(hours) THEN NULL ELSE hours END, 0)) AS avg_hours
  FROM recommendations GROUP BY app_id
), elements AS (
  SELECT app_id, unnest(tags) AS tag FROM staged WHERE len(tags) > 0
), summary AS (
  SELECT e.tag, count(*) AS game_count, avg(p.avg_hours) AS avg_hours
  FROM elements e LEFT JOIN per_game p ON e.app_id = p.app_id
  GROUP BY e.tag
)
SELECT CAST(row_number() OVER (ORDER BY avg_hours DESC, game_count DESC, tag) AS INTEGER) AS rank,
       tag, game_count, avg_hours
FROM summary WHERE tag IS NOT NULL AND avg_hours IS NOT NULL
ORDER BY rank LIMIT 10
