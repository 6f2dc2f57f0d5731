-- Per review app_id missing from the catalogue: rows and distinct review ids.
SELECT app_id, count(*) AS rows, count(DISTINCT review_id) AS reviews
FROM recommendations WHERE app_id NOT IN (SELECT app_id FROM games)
GROUP BY app_id
