-- Metadata lines that yield no staged row, with the first reason that applies.
WITH parsed AS (
  SELECT line_no,
         json_valid(line) AND json_type(line) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(line) THEN json_type(line, '$.app_id') END AS id_type,
         CASE WHEN json_valid(line) THEN json_extract_string(line, '$.app_id') END AS id_text,
         CASE WHEN json_valid(line) THEN json_exists(line, '$.app_id') END AS has_id,
         CASE WHEN json_valid(line) THEN json_exists(line, '$.tags') END AS has_tags
  FROM games_metadata
), converted AS (
  SELECT line_no, is_object, id_type, has_id, has_tags,
         CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN CAST(id_text AS BIGINT)
              WHEN id_type = 'DOUBLE' THEN CAST(trunc(CAST(id_text AS DOUBLE)) AS BIGINT)
              WHEN id_type = 'BOOLEAN' THEN CASE WHEN id_text = 'true' THEN 1 ELSE 0 END
              WHEN id_type = 'VARCHAR' AND regexp_full_match(trim(id_text), '[+-]?[0-9]+')
                   THEN CAST(trim(id_text) AS BIGINT)
         END AS app_id
  FROM parsed
), classified AS (
  SELECT line_no, app_id,
         CASE WHEN NOT coalesce(is_object, false) OR id_type IN ('NULL', 'ARRAY', 'OBJECT') THEN 'malformed'
              WHEN NOT has_id OR NOT has_tags THEN 'missing_key'
              WHEN app_id IS NULL THEN 'bad_id'
         END AS status
  FROM converted
), firsts AS (
  SELECT app_id, min(line_no) AS first_line FROM classified WHERE status IS NULL GROUP BY app_id
)
SELECT c.line_no,
       coalesce(c.status, 'repeated_id') AS reason
FROM classified c LEFT JOIN firsts f ON c.app_id = f.app_id
WHERE c.status IS NOT NULL OR c.line_no <> f.first_line
