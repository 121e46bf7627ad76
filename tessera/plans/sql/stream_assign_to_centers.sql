WITH cset AS (
    SELECT center_set FROM center_sets WHERE dataset <> 'housing'
    GROUP BY center_set ORDER BY count(*) DESC, center_set LIMIT 1
),
centers AS (SELECT cluster_no, x, y, center_id, dataset FROM center_sets WHERE center_set = (SELECT center_set FROM cset)),
pts AS (
    SELECT DISTINCT ON (point_id) point_id AS id, x, y FROM point_sets
    WHERE dataset = (SELECT any_value(dataset) FROM centers)
      AND x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), near AS (
    SELECT p.id, p.x, p.y, c.cluster_no,
           (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d2
    FROM pts p, centers c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY d2, c.cluster_no) = 1
)
SELECT id, cluster_no, d2 FROM near
