-- Catalogue games with a metadata record, with tags, and records without a catalogue game.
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
), ids AS (SELECT DISTINCT app_id FROM games)
SELECT (SELECT count(*) FROM ids) AS games,
       (SELECT count(*) FROM ids WHERE app_id IN (SELECT app_id FROM staged)) AS with_record,
       (SELECT count(*) FROM ids WHERE app_id IN (SELECT app_id FROM staged WHERE len(tags) > 0)) AS with_tags,
       (SELECT count(*) FROM staged WHERE app_id NOT IN (SELECT app_id FROM ids)) AS records_without_game
