-- Pixels of clear scenes that have a greenness.
-- uses: optical_readings
SELECT *, year(date)::INT AS year
FROM optical_readings
WHERE cloud_pct < 50 AND ndvi IS NOT NULL
