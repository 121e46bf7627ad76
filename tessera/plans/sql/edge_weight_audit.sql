WITH ge AS (SELECT DISTINCT ON (edge_id) * FROM graph_edges),
l AS (SELECT *, sqrt((p1x - p2x) * (p1x - p2x) + (p1y - p2y) * (p1y - p2y)) AS length FROM ge)
SELECT edge_id, dataset, w, length,
    CASE WHEN w IS NULL THEN 'null_weight'
         WHEN p1x = p2x AND p1y = p2y THEN 'self_loop'
         WHEN abs(w - length) <= 1e-9 * greatest(1.0, length) THEN 'ok'
         ELSE 'mismatch' END AS status
FROM l
