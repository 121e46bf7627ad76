WITH parsed AS (
    SELECT DISTINCT ON (site_id) site_id, subdivision, store_number, coordinates,
        upper(trim(subdivision)) AS code,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 2) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 1) AS DOUBLE) END AS lon
    FROM store_sites
),
sites AS (SELECT site_id AS id, lat AS x, lon AS y FROM parsed WHERE code = 'CA' AND lat IS NOT NULL AND lon IS NOT NULL),
sets AS (
    SELECT center_set, center_id AS id, x, y FROM center_sets WHERE dataset = 'housing'
    UNION ALL SELECT 'sites', id, x, y FROM sites
),
to_n AS (
    SELECT c.center_set, c.id, min((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)) AS d2
    FROM sets c, sites s GROUP BY c.center_set, c.id
),
from_n AS (
    SELECT c.center_set, s.id, min((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)) AS d2
    FROM sets c, sites s GROUP BY c.center_set, s.id
),
tot AS (
    SELECT c.center_set, sum(sqrt((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y))) AS distance_sum
    FROM sets c, sites s GROUP BY c.center_set
)
SELECT t.center_set, (SELECT count(*) FROM sets z WHERE z.center_set = t.center_set) AS k,
       sqrt((SELECT max(d2) FROM to_n WHERE to_n.center_set = t.center_set)) AS to_sites,
       sqrt((SELECT max(d2) FROM from_n WHERE from_n.center_set = t.center_set)) AS from_sites,
       t.distance_sum
FROM tot t
