-- Tie-corrected Spearman correlation of score and mean playtime over individual kept games.
WITH points AS (
  SELECT DISTINCT g.app_id, CAST(g.positive_ratio AS DOUBLE) AS x, h.y
  FROM games g
  JOIN (SELECT app_id, avg(hours) AS y FROM recommendations
        WHERE hours IS NOT NULL AND NOT isnan(hours) GROUP BY app_id) h ON g.app_id = h.app_id
  WHERE NOT coalesce(regexp_matches(g.title, 'dlc|soundtrack', 'i'), false) AND g.positive_ratio IS NOT NULL
), ranked AS (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM points
), s AS (
  SELECT count(*) AS n, covar_pop(rx, ry) AS c, stddev_pop(rx) AS sx, stddev_pop(ry) AS sy FROM ranked
)
SELECT n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS rho FROM s
