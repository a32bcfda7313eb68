-- uses: clear_pixels
SELECT lon, lat, year, ndvi AS max_ndvi, date AS peak_date, scene_id,
    count(DISTINCT scene_id) OVER (PARTITION BY lon, lat, year) AS clear_scenes
FROM clear_pixels
QUALIFY row_number() OVER (PARTITION BY lon, lat, year ORDER BY ndvi DESC, ts, scene_id) = 1
