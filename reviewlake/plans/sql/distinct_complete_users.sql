-- Complete user rows, each distinct row once.
SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, CAST(products AS INTEGER) AS products,
       CAST(reviews AS INTEGER) AS reviews
FROM users
WHERE user_id IS NOT NULL AND products IS NOT NULL AND reviews IS NOT NULL
