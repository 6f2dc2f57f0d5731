-- Per game: distinct reviews by verdict, mean playtime, reviewers, first and last review date.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM recommendations), t AS (
  SELECT app_id, user_id,
         CASE lower(trim(is_recommended)) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
         CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours,
         CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS DATE) AS day
  FROM r
)
SELECT app_id, count(*) AS reviews,
       count(*) FILTER (WHERE flag) AS positive,
       count(*) FILTER (WHERE NOT flag) AS negative,
       count(*) FILTER (WHERE flag IS NULL) AS unknown,
       avg(hours) AS mean_hours, count(DISTINCT user_id) AS reviewers,
       min(day) AS first_date, max(day) AS last_date
FROM t GROUP BY app_id
