WITH parsed AS (
    SELECT DISTINCT ON (site_id) site_id, subdivision, store_number, coordinates,
        upper(trim(subdivision)) AS code,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 2) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$')
             THEN CAST(regexp_extract(coordinates, '^\[\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\]$', 1) AS DOUBLE) END AS lon
    FROM store_sites
),
st AS (
    SELECT p.site_id, p.code, trim(p.store_number) AS sn,
        CASE WHEN s.code IS NULL THEN 'no_region'
             WHEN p.lat IS NULL THEN 'no_coordinates'
             WHEN NOT (p.lat BETWEEN s.lat_min AND s.lat_max AND p.lon BETWEEN s.lon_min AND s.lon_max) THEN 'outside'
             ELSE 'ok' END AS status
    FROM parsed p LEFT JOIN subdivisions s ON s.code = p.code
),
shared AS (SELECT code, sn FROM st GROUP BY code, sn HAVING count(*) >= 2)
SELECT st.code, count(*) AS sites,
    count(*) FILTER (WHERE status = 'ok') AS ok,
    count(*) FILTER (WHERE status = 'no_coordinates') AS no_coordinates,
    count(*) FILTER (WHERE status = 'outside') AS outside,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shared h WHERE h.code IS NOT DISTINCT FROM st.code AND h.sn = st.sn)) AS relisted
FROM st GROUP BY st.code
