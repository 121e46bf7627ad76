WITH parsed AS (
    SELECT DISTINCT ON (site_id) site_id, subdivision, store_number, coordinates,
        upper(trim(subdivision)) AS code,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 2) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 1) AS DOUBLE) END AS lon
    FROM store_sites
),
sites AS (SELECT site_id AS id, lat AS x, lon AS y FROM parsed WHERE code = 'CA' AND lat IS NOT NULL AND lon IS NOT NULL), cset AS (
    SELECT center_set FROM center_sets WHERE dataset = 'housing'
    GROUP BY center_set ORDER BY count(*) DESC, center_set LIMIT 1
),
cpts AS (SELECT center_id AS id, x, y FROM center_sets WHERE center_set = (SELECT center_set FROM cset)), h_n AS (
    SELECT a.id AS a_id, b.id AS b_id, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
    FROM cpts a, sites b
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY d2, b.id) = 1
),
h AS (
    SELECT sqrt(d2) AS distance, a_id, b_id FROM h_n ORDER BY d2 DESC, a_id LIMIT 1
)
SELECT distance, a_id, b_id FROM h
