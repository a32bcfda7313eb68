-- uses: optical_scene_means
SELECT site_id, date, count(*) AS scenes, sum(pixels)::BIGINT AS pixels, avg(ndvi) AS ndvi
FROM optical_scene_means
GROUP BY site_id, date
