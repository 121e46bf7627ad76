WITH vp AS (
    SELECT DISTINCT ON (point_id) dataset, point_id AS id, x, y, radius, label
    FROM point_sets
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), d AS (
    SELECT dataset FROM graph_edges
    GROUP BY dataset ORDER BY count(DISTINCT edge_id) DESC, dataset LIMIT 1
),
pts AS (SELECT * FROM vp WHERE dataset = (SELECT dataset FROM d))
SELECT x, y, CASE WHEN (SELECT bool_or(radius IS NOT NULL) FROM pts) THEN radius END AS radius FROM pts
