-- Catalogue ids no review refers to.
SELECT DISTINCT app_id FROM games WHERE app_id NOT IN (SELECT app_id FROM recommendations)
