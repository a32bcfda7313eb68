-- uses: site_optical_pixels
SELECT site_id, scene_id, date, count(*) AS pixels, count(ndvi) AS valid_pixels, avg(ndvi) AS ndvi
FROM site_optical_pixels
WHERE cloud_pct < 50
GROUP BY site_id, scene_id, date
