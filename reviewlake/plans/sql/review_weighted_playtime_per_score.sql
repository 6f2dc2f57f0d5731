-- Review-weighted mean playtime per score over distinct (game, score) pairs.
WITH pairs AS (
  SELECT DISTINCT app_id, positive_ratio
  FROM games WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
), r AS (
  SELECT app_id, hours FROM recommendations WHERE hours IS NOT NULL AND NOT isnan(hours)
)
SELECT p.positive_ratio, count(*) AS reviews, avg(r.hours) AS avg_hours
FROM pairs p JOIN r ON p.app_id = r.app_id
GROUP BY p.positive_ratio
