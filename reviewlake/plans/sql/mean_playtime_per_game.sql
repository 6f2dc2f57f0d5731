-- Mean playtime per game over its reviews, NULL and NaN skipped.
SELECT CAST(app_id AS INTEGER) AS app_id, avg(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS avg_hours
FROM recommendations GROUP BY app_id
