-- Average ascending rank of each distinct playtime value.
WITH counts AS (
  SELECT hours, count(*) AS row_count FROM recommendations
  WHERE hours IS NOT NULL AND NOT isnan(hours) GROUP BY hours
)
SELECT hours, row_count,
       CAST(coalesce(sum(row_count) OVER (ORDER BY hours ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            + (row_count + 1) / 2.0 AS DOUBLE) AS avg_rank
FROM counts
