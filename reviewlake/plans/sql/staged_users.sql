-- User profiles with 32-bit integers, repeats kept.
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(products AS INTEGER) AS products,
       CAST(reviews AS INTEGER) AS reviews
FROM users
