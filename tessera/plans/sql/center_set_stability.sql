WITH sets AS (SELECT center_set, dataset, count(*) AS k FROM center_sets GROUP BY ALL),
pairs AS (
    SELECT a.dataset, a.k, a.center_set AS set_a, b.center_set AS set_b
    FROM sets a JOIN sets b ON a.dataset = b.dataset AND a.k = b.k AND a.center_set < b.center_set
),
ab AS (
    SELECT p.set_a, p.set_b, ca.center_id,
           min((ca.x - cb.x) * (ca.x - cb.x) + (ca.y - cb.y) * (ca.y - cb.y)) AS d2
    FROM pairs p JOIN center_sets ca ON ca.center_set = p.set_a JOIN center_sets cb ON cb.center_set = p.set_b
    GROUP BY ALL
),
ba AS (
    SELECT p.set_a, p.set_b, cb.center_id,
           min((ca.x - cb.x) * (ca.x - cb.x) + (ca.y - cb.y) * (ca.y - cb.y)) AS d2
    FROM pairs p JOIN center_sets ca ON ca.center_set = p.set_a JOIN center_sets cb ON cb.center_set = p.set_b
    GROUP BY ALL
),
m AS (SELECT set_a, set_b, max(d2) AS d2 FROM (SELECT * FROM ab UNION ALL SELECT * FROM ba) GROUP BY ALL)
SELECT p.dataset, p.k, p.set_a, p.set_b, sqrt(m.d2) AS hausdorff FROM pairs p JOIN m USING (set_a, set_b)
