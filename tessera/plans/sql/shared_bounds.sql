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
cset AS (
    SELECT center_set FROM center_sets WHERE dataset = 'housing'
    GROUP BY center_set ORDER BY count(*) DESC, center_set LIMIT 1
),
allp AS (
    SELECT latitude AS a, longitude AS b FROM demand_blocks WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL SELECT x, y FROM sites
    UNION ALL SELECT x, y FROM center_sets WHERE center_set = (SELECT center_set FROM cset)
)
SELECT 0 AS dim, min(a) AS lo, max(a) AS hi FROM allp
UNION ALL SELECT 1, min(b), max(b) FROM allp
