-- Raw reviews of games with a row passing the title filter.
SELECT * FROM recommendations
WHERE app_id IN (SELECT app_id FROM games
                 WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false))
