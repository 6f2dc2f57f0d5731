-- Games without add-ons and soundtracks; null tokens and NaN prices as NULL.
SELECT app_id,
       CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
       CASE WHEN date_release IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_release END AS date_release,
       win, mac, linux,
       CASE WHEN rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE rating END AS rating,
       positive_ratio, user_reviews,
       CASE WHEN isnan(price_final) THEN NULL ELSE price_final END AS price_final,
       CASE WHEN isnan(price_original) THEN NULL ELSE price_original END AS price_original,
       discount,
       steam_deck
FROM games
WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
