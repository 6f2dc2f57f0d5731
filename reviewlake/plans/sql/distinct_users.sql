-- Each distinct user row once; NULLs compare equal.
SELECT DISTINCT user_id, products, reviews FROM users
