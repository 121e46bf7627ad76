WITH vp AS (
    SELECT DISTINCT ON (point_id) dataset, point_id AS id, x, y, radius, label
    FROM point_sets
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), loc AS (SELECT dataset, x, y, min(id) AS pid FROM vp GROUP BY dataset, x, y),
ge AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges),
res AS (
    SELECT ge.dataset, ge.edge_id, ge.w, l1.pid AS a, l2.pid AS b
    FROM ge
    LEFT JOIN loc l1 ON l1.dataset = ge.dataset AND l1.x = ge.p1x AND l1.y = ge.p1y
    LEFT JOIN loc l2 ON l2.dataset = ge.dataset AND l2.x = ge.p2x AND l2.y = ge.p2y
),
oriented AS (
    SELECT dataset, least(a, b) AS src, greatest(a, b) AS dst, w, edge_id
    FROM res
    WHERE w IS NOT NULL AND isfinite(w) AND w >= 0 AND a IS NOT NULL AND b IS NOT NULL AND a <> b
),
ce AS (
    SELECT dataset, src, dst, w, edge_id FROM oriented
    QUALIFY row_number() OVER (PARTITION BY dataset, src, dst ORDER BY w, edge_id) = 1
)
SELECT dataset, src, dst, w, edge_id FROM ce
