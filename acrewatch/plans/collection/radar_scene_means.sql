-- uses: site_radar_pixels
SELECT site_id, scene_id, date, count(*) AS pixels, avg(vv) AS vv, avg(vh) AS vh
FROM site_radar_pixels
GROUP BY site_id, scene_id, date
