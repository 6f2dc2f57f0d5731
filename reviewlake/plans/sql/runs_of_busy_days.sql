-- Per game, longest runs of days with more than twice its mean reviews per day with reviews.
WITH RECURSIVE r AS (SELECT DISTINCT ON (review_id) * FROM recommendations), d AS (
  SELECT app_id,
         CAST(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS DATE) AS day,
         count(*) AS n, count(*) FILTER (WHERE lower(trim(is_recommended)) = 'true') AS p
  FROM r GROUP BY ALL
), busy AS (
  SELECT d.* FROM d JOIN (SELECT app_id, avg(n) AS mean FROM d WHERE day IS NOT NULL GROUP BY app_id) u USING (app_id)
  WHERE day IS NOT NULL AND n > 2 * mean
), run AS (
  SELECT b.app_id, b.day AS first_day, b.day AS last_day, b.n, b.p FROM busy b
  WHERE NOT EXISTS (SELECT 1 FROM busy e WHERE e.app_id = b.app_id AND e.day = b.day - 1)
  UNION ALL
  SELECT run.app_id, first_day, b.day, run.n + b.n, run.p + b.p FROM run JOIN busy b ON b.app_id = run.app_id AND b.day = last_day + 1
)
SELECT app_id, first_day, max(last_day) AS last_day, max(n) AS reviews, max(p) AS positive_reviews
FROM run GROUP BY app_id, first_day
