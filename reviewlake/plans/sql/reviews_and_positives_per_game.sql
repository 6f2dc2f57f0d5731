-- Review count and positive review count per game.
SELECT app_id, count(*) AS total_reviews,
       count(*) FILTER (WHERE lower(trim(is_recommended)) = 'true') AS positive_reviews
FROM recommendations GROUP BY app_id
