WITH cset AS (
    SELECT center_set FROM center_sets WHERE dataset = 'housing'
    GROUP BY center_set ORDER BY count(*) DESC, center_set LIMIT 1
),
centers AS (SELECT cluster_no, x, y, center_id FROM center_sets WHERE center_set = (SELECT center_set FROM cset)),
pts AS (
    SELECT DISTINCT ON (block_id) block_id AS id, latitude AS x, longitude AS y
    FROM demand_blocks WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), near AS (
    SELECT p.id, p.x, p.y, c.cluster_no,
           (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d2
    FROM pts p, centers c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY d2, c.cluster_no) = 1
)
SELECT c.cluster_no, c.x, c.y, count(near.id) AS weight
FROM centers c LEFT JOIN near ON near.cluster_no = c.cluster_no
GROUP BY c.cluster_no, c.x, c.y
