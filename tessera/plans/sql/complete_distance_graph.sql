WITH vp AS (
    SELECT DISTINCT ON (point_id) dataset, point_id AS id, x, y, radius, label
    FROM point_sets
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), d AS (
    SELECT dataset FROM graph_edges
    GROUP BY dataset ORDER BY count(DISTINCT edge_id) DESC, dataset LIMIT 1
),
p AS (SELECT id, x, y FROM vp WHERE dataset = (SELECT dataset FROM d))
SELECT a.id AS src, b.id AS dst, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS w
FROM p a JOIN p b ON a.id < b.id
