WITH top2 AS (
    SELECT center_set FROM center_sets GROUP BY center_set ORDER BY count(*) DESC, center_set LIMIT 2
)
SELECT min(center_id) AS center_id, x, y, count(*) AS copies
FROM center_sets WHERE center_set IN (SELECT center_set FROM top2) GROUP BY x, y
