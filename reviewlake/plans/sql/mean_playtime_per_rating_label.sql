-- Staged games and mean per-game playtime per store rating label; unreviewed games count 0.
WITH staged AS (
  SELECT app_id,
         CASE WHEN rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE rating END AS rating
  FROM games WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
), per_game AS (
  SELECT app_id, avg(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS avg_hours
  FROM recommendations GROUP BY app_id
)
SELECT s.rating, count(*) AS games, avg(coalesce(p.avg_hours, 0)) AS avg_hours
FROM staged s LEFT JOIN per_game p ON s.app_id = p.app_id
GROUP BY s.rating
