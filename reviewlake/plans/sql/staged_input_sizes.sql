-- Rows of the three staged CSV inputs.
SELECT 'stg.games' AS table_name,
       (SELECT count(*) FROM games WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)) AS row_count
UNION ALL SELECT 'stg.recommendations', (SELECT count(*) FROM recommendations)
UNION ALL SELECT 'stg.users', (SELECT count(*) FROM users)
