WITH parsed AS (
    SELECT DISTINCT ON (site_id) site_id, subdivision, store_number, coordinates,
        upper(trim(subdivision)) AS code,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 2) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 1) AS DOUBLE) END AS lon
    FROM store_sites
)
SELECT site_id, lat, lon FROM parsed
