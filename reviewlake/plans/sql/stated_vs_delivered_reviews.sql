-- Per profile: stated review count, delivered distinct reviews, and the difference.
WITH u AS (SELECT user_id, any_value(reviews) AS declared FROM users GROUP BY user_id),
o AS (SELECT user_id, count(DISTINCT review_id) AS observed FROM recommendations GROUP BY user_id)
SELECT u.user_id, u.declared, coalesce(o.observed, 0) AS observed,
       coalesce(o.observed, 0) - u.declared AS gap
FROM u LEFT JOIN o ON u.user_id = o.user_id
