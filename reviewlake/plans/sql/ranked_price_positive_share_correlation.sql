-- Tie-corrected Spearman correlation of price and positive-review share over kept games.
WITH r AS (
  SELECT DISTINCT ON (review_id) app_id,
         CASE lower(trim(is_recommended)) WHEN 'true' THEN 1.0 WHEN 'false' THEN 0.0 END AS flag
  FROM recommendations
), share AS (
  SELECT app_id, avg(flag) AS y FROM r WHERE flag IS NOT NULL GROUP BY app_id
), points AS (
  SELECT DISTINCT g.app_id, g.price_final AS x, s.y
  FROM games g JOIN share s ON g.app_id = s.app_id
  WHERE NOT coalesce(regexp_matches(g.title, 'dlc|soundtrack', 'i'), false)
    AND g.price_final IS NOT NULL AND NOT isnan(g.price_final)
), ranked AS (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM points
), s AS (
  SELECT count(*) AS n, covar_pop(rx, ry) AS c, stddev_pop(rx) AS sx, stddev_pop(ry) AS sy FROM ranked
)
SELECT n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS rho FROM s
