-- Staged games narrowed to seven typed columns.
SELECT CAST(app_id AS INTEGER) AS app_id,
       CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title,
       CAST(CASE WHEN date_release IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_release END AS DATE) AS date_release,
       CASE WHEN rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE rating END AS rating,
       CAST(positive_ratio AS INTEGER) AS positive_ratio,
       CAST(user_reviews AS INTEGER) AS user_reviews,
       CAST(CASE WHEN isnan(price_final) THEN NULL ELSE price_final END AS DECIMAL(38,15)) AS price_final
FROM games
WHERE NOT coalesce(regexp_matches(title, 'dlc|soundtrack', 'i'), false)
