SELECT min(block_id) AS id, latitude AS lat, longitude AS lon, count(DISTINCT block_id) AS blocks
FROM demand_blocks WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
