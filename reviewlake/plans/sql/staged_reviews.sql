-- All reviews with 32-bit ids, parsed dates and flags, NaN hours as NULL.
SELECT CAST(app_id AS INTEGER) AS app_id,
       CAST(helpful AS INTEGER) AS helpful,
       CAST(funny AS INTEGER) AS funny,
       CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS date,
       CASE lower(trim(is_recommended)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_recommended,
       CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours,
       CAST(user_id AS INTEGER) AS user_id,
       CAST(review_id AS INTEGER) AS review_id
FROM recommendations
