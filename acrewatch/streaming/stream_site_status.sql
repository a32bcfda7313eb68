-- uses: optical_scene_means
SELECT site_id, row_number() OVER in_order AS observations,
    scene_id AS latest_scene_id, date AS latest_date, ndvi AS latest_ndvi,
    lag(date) OVER in_order AS previous_date, lag(ndvi) OVER in_order AS previous_ndvi,
    coalesce(previous_ndvi - ndvi > 0.1e0, false) AS fading
FROM optical_scene_means
WHERE ndvi IS NOT NULL
WINDOW in_order AS (PARTITION BY site_id ORDER BY date, scene_id)
QUALIFY lead(date) OVER in_order IS NULL
