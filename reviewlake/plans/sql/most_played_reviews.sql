-- The ten distinct reviews of each game with the most hours, ties by review id.
WITH r AS (SELECT DISTINCT ON (review_id) * FROM recommendations WHERE hours IS NOT NULL AND NOT isnan(hours))
SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY hours DESC, review_id) AS INTEGER) AS rank, review_id, user_id, hours,
       CASE lower(trim(is_recommended)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_recommended
FROM r QUALIFY rank <= 10
