-- Distinct ids of games with a row passing the title filter.
SELECT DISTINCT app_id FROM games
WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
