-- Staged reviews with whole hours (half to even) and date and flag as text.
SELECT CAST(app_id AS INTEGER) AS app_id,
       CAST(helpful AS INTEGER) AS helpful,
       CAST(funny AS INTEGER) AS funny,
       strftime(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                     THEN TRY_CAST(trim(date) AS TIMESTAMP) END, '%Y-%m-%d %H:%M:%S') AS date,
       CASE lower(trim(is_recommended)) WHEN 'true' THEN 'true' WHEN 'false' THEN 'false' END AS is_recommended,
       CAST(round_even(CASE WHEN isnan(hours) THEN NULL ELSE hours END, 0) AS INTEGER) AS hours,
       CAST(user_id AS INTEGER) AS user_id,
       CAST(review_id AS INTEGER) AS review_id
FROM recommendations
