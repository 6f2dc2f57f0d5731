-- Per game and month with reviews: reviews so far and the share of positive ones among them.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM recommendations), m AS (
  SELECT app_id,
         strftime(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                       THEN TRY_CAST(trim(date) AS TIMESTAMP) END, '%Y-%m') AS month,
         count(*) AS n, count(*) FILTER (WHERE lower(trim(is_recommended)) = 'true') AS p
  FROM r GROUP BY ALL
)
SELECT a.app_id, a.month, a.n AS month_reviews, CAST(sum(b.n) AS BIGINT) AS total_reviews,
       CAST(sum(b.p) AS BIGINT) AS positive_reviews, 100.0 * CAST(sum(b.p) AS DOUBLE) / CAST(sum(b.n) AS DOUBLE) AS positive_ratio
FROM m a JOIN m b ON a.app_id = b.app_id AND b.month <= a.month
GROUP BY a.app_id, a.month, a.n
