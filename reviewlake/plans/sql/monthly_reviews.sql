-- Distinct reviews, positives and mean playtime per review month.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM recommendations)
SELECT strftime(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                     THEN TRY_CAST(trim(date) AS TIMESTAMP) END, '%Y-%m') AS month,
       count(*) AS reviews,
       count(*) FILTER (WHERE lower(trim(is_recommended)) = 'true') AS positive,
       avg(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS mean_hours
FROM r GROUP BY 1
