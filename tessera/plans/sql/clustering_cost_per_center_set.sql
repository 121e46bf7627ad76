WITH sets AS (SELECT center_set, dataset, count(*) AS k FROM center_sets GROUP BY ALL),
vp AS (
    SELECT DISTINCT ON (point_id) dataset, point_id AS id, x, y FROM point_sets
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
),
dem AS (
    SELECT DISTINCT ON (block_id) 'housing' AS dataset, block_id AS id, latitude AS x, longitude AS y
    FROM demand_blocks WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pts AS (SELECT * FROM vp UNION ALL SELECT * FROM dem),
near AS (
    SELECT c.center_set, p.id, c.cluster_no, (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d2
    FROM pts p JOIN center_sets c ON c.dataset = p.dataset
    QUALIFY row_number() OVER (PARTITION BY c.center_set, p.id ORDER BY d2, c.cluster_no) = 1
),
agg AS (SELECT center_set, sum(d2) AS cost, count(*) AS points, count(DISTINCT cluster_no) AS used FROM near GROUP BY center_set)
SELECT sets.center_set, sets.dataset, sets.k, coalesce(cost, 0.0) AS cost, sets.k - coalesce(used, 0) AS empty,
       coalesce(points, 0) AS points
FROM sets LEFT JOIN agg USING (center_set)
