-- Catalogue ids listed more than once, with the number of distinct listing variants.
WITH v AS (SELECT *, count(*) AS n FROM games GROUP BY ALL)
SELECT app_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants FROM v GROUP BY app_id HAVING sum(n) > 1
