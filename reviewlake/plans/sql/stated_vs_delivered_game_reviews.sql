-- Per distinct catalogue statement: stated review count and positive ratio against delivered reviews.
WITH r AS (
  SELECT DISTINCT ON (review_id) app_id,
         CASE lower(trim(is_recommended)) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
  FROM recommendations
), per_game AS (
  SELECT app_id, count(*) AS observed_reviews,
         count(*) FILTER (WHERE flag) AS positive, count(flag) AS known
  FROM r GROUP BY app_id
), stated AS (
  SELECT DISTINCT app_id, user_reviews AS stated_reviews, positive_ratio AS stated_positive_ratio FROM games
)
SELECT s.app_id, s.stated_reviews, coalesce(p.observed_reviews, 0) AS observed_reviews,
       coalesce(p.observed_reviews, 0) - s.stated_reviews AS review_gap,
       s.stated_positive_ratio,
       CAST(round(p.positive * 100.0 / nullif(p.known, 0)) AS BIGINT) AS observed_positive_ratio,
       CAST(round(p.positive * 100.0 / nullif(p.known, 0)) AS BIGINT) - s.stated_positive_ratio AS ratio_gap
FROM stated s LEFT JOIN per_game p ON s.app_id = p.app_id
