-- Each optical reading, once for every site whose box holds it.
-- uses: site_boxes, optical_readings
SELECT s.site_id, s.lon AS site_lon, s.lat AS site_lat, p.*
FROM site_boxes s
JOIN optical_readings p ON p.lon BETWEEN s.xmin AND s.xmax AND p.lat BETWEEN s.ymin AND s.ymax
