-- Each radar reading, once for every site whose box holds it.
-- uses: site_boxes, radar_readings
SELECT s.site_id, p.*
FROM site_boxes s
JOIN radar_readings p ON p.lon BETWEEN s.xmin AND s.xmax AND p.lat BETWEEN s.ymin AND s.ymax
