WITH RECURSIVE parsed AS (
    SELECT DISTINCT ON (site_id) site_id, subdivision, store_number, coordinates,
        upper(trim(subdivision)) AS code,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 2) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 1) AS DOUBLE) END AS lon
    FROM store_sites
),
sites AS (SELECT site_id AS id, lat AS x, lon AS y FROM parsed WHERE code = 'CA' AND lat IS NOT NULL AND lon IS NOT NULL),
e0 AS (
    SELECT a.id AS src, b.id AS dst, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS w
    FROM sites a JOIN sites b ON a.id < b.id
),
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
cv AS (SELECT id FROM sites),
ck AS (SELECT src, dst FROM forest ORDER BY w DESC, src DESC, dst DESC OFFSET 9),
cs AS (SELECT src AS u, dst AS v FROM ck UNION ALL SELECT dst AS u, src AS v FROM ck),
creach(s, node) AS (
    SELECT id, id FROM cv
    UNION
    SELECT creach.s, cs.v FROM creach JOIN cs ON cs.u = creach.node
),
comp AS (SELECT s AS id, min(node) AS component FROM creach GROUP BY s)
SELECT comp.component AS cluster_id, count(*) AS size, avg(s.x) AS lat, avg(s.y) AS lon
FROM comp JOIN sites s USING (id) GROUP BY comp.component
