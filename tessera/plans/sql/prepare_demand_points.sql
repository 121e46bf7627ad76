WITH dl AS (
    SELECT min(block_id) AS id, latitude AS lat, longitude AS lon FROM demand_blocks
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude
)
SELECT id, lat, lon FROM dl
