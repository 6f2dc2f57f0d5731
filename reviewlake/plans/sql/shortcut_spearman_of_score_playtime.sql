-- Spearman shortcut coefficient over the playtime-by-rating rows, ranks without tie correction.
WITH staged AS (
  SELECT app_id, CAST(positive_ratio AS INTEGER) AS positive_ratio
  FROM games WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
), per_game AS (
  SELECT app_id, avg(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS avg_hours
  FROM recommendations GROUP BY app_id
), m AS (
  SELECT s.positive_ratio AS x, avg(coalesce(p.avg_hours, 0)) AS y
  FROM staged s LEFT JOIN per_game p ON s.app_id = p.app_id GROUP BY s.positive_ratio
), ranked AS (
  SELECT CASE WHEN x IS NOT NULL THEN rank() OVER (ORDER BY x NULLS LAST)
                   + (count(*) OVER (PARTITION BY x) - 1) / 2.0 END AS rx,
         CASE WHEN y IS NOT NULL THEN rank() OVER (ORDER BY y NULLS LAST)
                   + (count(*) OVER (PARTITION BY y) - 1) / 2.0 END AS ry
  FROM m
), s AS (
  SELECT count(*) AS n, CAST(coalesce(sum((rx - ry) * (rx - ry)), 0) AS DOUBLE) AS sum_d2 FROM ranked
)
SELECT n, sum_d2,
       CASE WHEN n >= 2 THEN 1 - 6 * sum_d2 / (CAST(n AS DOUBLE) * (CAST(n AS DOUBLE) * n - 1)) END AS rho
FROM s
