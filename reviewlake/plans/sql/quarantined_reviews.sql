-- Reviews failing a check, with the first failed check.
WITH r AS (
  SELECT review_id, app_id,
    CASE WHEN NOT coalesce(regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'), false)
              OR TRY_CAST(trim(date) AS TIMESTAMP) IS NULL THEN 'bad_date'
         WHEN lower(trim(is_recommended)) IS NULL OR lower(trim(is_recommended)) NOT IN ('true', 'false') THEN 'bad_flag'
         WHEN hours IS NULL OR isnan(hours) THEN 'bad_hours'
         WHEN app_id NOT IN (SELECT app_id FROM games) THEN 'unknown_game'
    END AS reason
  FROM recommendations
)
SELECT review_id, app_id, reason FROM r WHERE reason IS NOT NULL
