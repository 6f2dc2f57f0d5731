-- Raw reviews with no NULL value and no NaN hours.
SELECT * FROM recommendations
WHERE app_id IS NOT NULL AND helpful IS NOT NULL AND funny IS NOT NULL AND date IS NOT NULL
  AND is_recommended IS NOT NULL AND hours IS NOT NULL AND NOT isnan(hours)
  AND user_id IS NOT NULL AND review_id IS NOT NULL
