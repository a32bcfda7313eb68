-- Each site's days with an observed greenness.
-- uses: optical_scene_means
SELECT site_id, date, avg(ndvi) AS ndvi
FROM optical_scene_means
WHERE ndvi IS NOT NULL
GROUP BY site_id, date
