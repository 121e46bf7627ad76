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
blocks AS (
    SELECT DISTINCT ON (block_id) block_id, latitude, longitude, population FROM demand_blocks
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
nb AS (
    SELECT b.block_id, b.population, s.id AS site_id,
           (b.latitude - s.x) * (b.latitude - s.x) + (b.longitude - s.y) * (b.longitude - s.y) AS d2
    FROM blocks b, sites s
    QUALIFY row_number() OVER (PARTITION BY b.block_id ORDER BY d2, s.id) = 1
)
SELECT block_id, site_id, sqrt(d2) AS distance FROM nb
