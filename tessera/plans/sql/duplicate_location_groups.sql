WITH vp AS (
    SELECT DISTINCT ON (point_id) dataset, point_id AS id, x, y, radius, label
    FROM point_sets
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
)
SELECT dataset, x, y, min(id) AS keep_id, count(*) AS members, list_sort(list(id)) AS ids
FROM vp GROUP BY dataset, x, y HAVING count(*) >= 2
