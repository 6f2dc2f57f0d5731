-- Every listing with strict integers, null tokens as NULL and the release date as a timestamp;
-- a missing id, score or review count fails the statement.
SELECT CASE WHEN app_id IS NULL OR positive_ratio IS NULL OR user_reviews IS NULL
            THEN error('NULL value in an integer column') ELSE app_id END AS app_id,
       CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
       CAST(CASE WHEN date_release IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_release END AS TIMESTAMP) AS date_release,
       win, mac, linux,
       CASE WHEN rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE rating END AS rating,
       positive_ratio, user_reviews,
       CASE WHEN isnan(price_final) THEN NULL ELSE price_final END AS price_final,
       CASE WHEN isnan(price_original) THEN NULL ELSE price_original END AS price_original,
       discount,
       steam_deck
FROM games
