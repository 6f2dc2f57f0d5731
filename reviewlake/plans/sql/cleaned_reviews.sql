-- Complete, distinct reviews converted leniently, without rows left incomplete.
WITH complete AS (
  SELECT DISTINCT * FROM recommendations
  WHERE app_id IS NOT NULL AND helpful IS NOT NULL AND funny IS NOT NULL AND date IS NOT NULL
    AND is_recommended IS NOT NULL AND hours IS NOT NULL AND NOT isnan(hours)
    AND user_id IS NOT NULL AND review_id IS NOT NULL
), typed AS (
  SELECT app_id, helpful, funny,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS date,
         CASE lower(trim(is_recommended)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_recommended,
         hours, user_id, review_id
  FROM complete
)
SELECT * FROM typed WHERE date IS NOT NULL AND is_recommended IS NOT NULL
