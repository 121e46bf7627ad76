WITH ge AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges),
locs AS (SELECT DISTINCT dataset, x, y FROM point_sets WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (
    SELECT ge.edge_id, ge.dataset,
        EXISTS (SELECT 1 FROM locs l WHERE l.dataset = ge.dataset AND l.x = ge.p1x AND l.y = ge.p1y) AS p1_found,
        EXISTS (SELECT 1 FROM locs l WHERE l.dataset = ge.dataset AND l.x = ge.p2x AND l.y = ge.p2y) AS p2_found
    FROM ge
)
SELECT * FROM f WHERE NOT (p1_found AND p2_found)
