-- Review ids delivered more than once.
SELECT review_id, count(*) AS rows FROM recommendations GROUP BY review_id HAVING count(*) > 1
