-- The rows of all three feeds, with their two measures as a and b.
SELECT 'optical' AS sensor, scene_id, ts, lon, lat, ingested_at, b4 AS a, b8 AS b, cloud_pct FROM optical_pixels
UNION ALL
SELECT 'radar', scene_id, ts, lon, lat, ingested_at, vv, vh, NULL FROM radar_pixels
UNION ALL
SELECT 'weather', scene_id, ts, lon, lat, ingested_at, temperature_2m, total_precipitation_sum, NULL FROM weather_cells
