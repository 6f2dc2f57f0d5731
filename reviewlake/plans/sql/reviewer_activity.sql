-- Per reviewer: distinct reviews, games, positives, total and mean playtime, owned products.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM recommendations), a AS (
  SELECT user_id, count(*) AS reviews, count(DISTINCT app_id) AS games,
         count(*) FILTER (WHERE lower(trim(is_recommended)) = 'true') AS positive,
         coalesce(sum(CASE WHEN isnan(hours) THEN NULL ELSE hours END), 0) AS total_hours,
         avg(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS mean_hours
  FROM r GROUP BY user_id
), u AS (SELECT user_id, any_value(products) AS products FROM users GROUP BY user_id)
SELECT a.user_id, a.reviews, a.games, a.positive, CAST(a.total_hours AS DOUBLE) AS total_hours,
       a.mean_hours, u.products
FROM a LEFT JOIN u ON a.user_id = u.user_id
