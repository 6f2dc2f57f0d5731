-- The five playtime-by-rating rows with the smallest score, NULL last.
WITH staged AS (
  SELECT app_id, CAST(positive_ratio AS INTEGER) AS positive_ratio
  FROM games WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
), per_game AS (
  SELECT app_id, avg(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS avg_hours
  FROM recommendations GROUP BY app_id
)
SELECT s.positive_ratio, avg(coalesce(p.avg_hours, 0)) AS avg_hours
FROM staged s LEFT JOIN per_game p ON s.app_id = p.app_id
GROUP BY s.positive_ratio ORDER BY s.positive_ratio NULLS LAST LIMIT 5
