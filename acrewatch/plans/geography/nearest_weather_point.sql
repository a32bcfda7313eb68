WITH pairs AS (
    SELECT site_id, p.lon AS point_lon, p.lat AS point_lat,
        sqrt((p.lon - s.lon) * (p.lon - s.lon) + (p.lat - s.lat) * (p.lat - s.lat)) AS distance
    FROM sites s
    JOIN (SELECT DISTINCT lon, lat FROM weather_cells) p
        ON p.lon BETWEEN s.lon - 0.3e0 AND s.lon + 0.3e0 AND p.lat BETWEEN s.lat - 0.3e0 AND s.lat + 0.3e0
),
nearest AS (
    SELECT * FROM pairs WHERE distance <= 0.25e0
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance, point_lon, point_lat) = 1
)
SELECT site_id, point_lon, point_lat, distance
FROM sites LEFT JOIN nearest USING (site_id)
