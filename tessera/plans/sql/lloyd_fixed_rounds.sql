WITH RECURSIVE cset AS (
    SELECT center_set FROM center_sets WHERE dataset = 'housing'
    GROUP BY center_set ORDER BY count(*) DESC, center_set LIMIT 1
),
centers AS (SELECT cluster_no, x, y, center_id FROM center_sets WHERE center_set = (SELECT center_set FROM cset)),
pts AS (
    SELECT DISTINCT ON (block_id) block_id AS id, latitude AS x, longitude AS y
    FROM demand_blocks WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
rounds(r, cluster_no, x, y) AS (
    SELECT 0, cluster_no, x, y FROM centers
    UNION ALL
    SELECT r + 1, cluster_no, avg(px), avg(py) FROM (
        SELECT rounds.r, rounds.cluster_no, p.x AS px, p.y AS py FROM pts p, rounds
        WHERE rounds.r < 5
        QUALIFY row_number() OVER (
            PARTITION BY p.id
            ORDER BY (p.x - rounds.x) * (p.x - rounds.x) + (p.y - rounds.y) * (p.y - rounds.y), rounds.cluster_no
        ) = 1
    ) GROUP BY r, cluster_no
),
final AS (SELECT cluster_no, x, y FROM rounds WHERE r = 5),
fa AS (
    SELECT p.id, f.cluster_no, (p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y) AS d2
    FROM pts p, final f
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY d2, f.cluster_no) = 1
)
SELECT f.cluster_no, f.x, f.y, coalesce(s.size, 0) AS size, (SELECT sum(d2) FROM fa) AS cost
FROM final f LEFT JOIN (SELECT cluster_no, count(*) AS size FROM fa GROUP BY cluster_no) s USING (cluster_no)
