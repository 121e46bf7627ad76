WITH RECURSIVE vp AS (
    SELECT DISTINCT ON (point_id) dataset, point_id AS id, x, y, radius, label
    FROM point_sets
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), d AS (
    SELECT dataset FROM graph_edges WHERE dataset LIKE '%-%-%'
    GROUP BY dataset ORDER BY count(DISTINCT edge_id) DESC, dataset LIMIT 1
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
),
e0 AS (SELECT src, dst, w FROM ce WHERE dataset = (SELECT dataset FROM d)),
e AS (SELECT src, dst, w, row_number() OVER (ORDER BY w, src, dst) AS r FROM e0),
es AS (SELECT src AS u, dst AS v, r FROM e UNION ALL SELECT dst AS u, src AS v, r FROM e),
reach(r, node) AS (
    SELECT r, src FROM e
    UNION
    SELECT reach.r, es.v FROM reach JOIN es ON es.u = reach.node AND es.r < reach.r
),
forest AS (
    SELECT e.src, e.dst, e.w FROM e
    WHERE NOT EXISTS (SELECT 1 FROM reach WHERE reach.r = e.r AND reach.node = e.dst)
),
cv AS (SELECT id FROM vp WHERE dataset = (SELECT dataset FROM d)),
ck AS (SELECT src, dst FROM forest ORDER BY w DESC, src DESC, dst DESC OFFSET 2),
cs AS (SELECT src AS u, dst AS v FROM ck UNION ALL SELECT dst AS u, src AS v FROM ck),
creach(s, node) AS (
    SELECT id, id FROM cv
    UNION
    SELECT creach.s, cs.v FROM creach JOIN cs ON cs.u = creach.node
),
comp AS (SELECT s AS id, min(node) AS component FROM creach GROUP BY s)
SELECT comp.component AS cluster_id, vp.id, vp.x, vp.y, vp.radius,
       CASE WHEN vp.radius IS NOT NULL THEN greatest(400 * vp.radius, 50.0) END AS size
FROM comp JOIN vp USING (id)
