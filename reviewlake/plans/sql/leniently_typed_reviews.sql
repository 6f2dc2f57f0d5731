-- Every review converted without failing; unparseable values become NULL.
SELECT app_id, helpful, funny,
       CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(trim(date) AS TIMESTAMP) END AS date,
       CASE lower(trim(is_recommended)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_recommended,
       CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours,
       user_id, review_id
FROM recommendations
