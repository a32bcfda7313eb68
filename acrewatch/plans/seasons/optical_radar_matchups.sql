-- uses: green_days, radar_scene_means
WITH radar_days AS (SELECT site_id, date, avg(vv) AS vv, avg(vh) AS vh FROM radar_scene_means GROUP BY ALL)
SELECT g.site_id, g.date, ndvi, r.date AS radar_date, vv, vh, 4 * vh / (vv + vh) AS rvi
FROM green_days g
LEFT JOIN radar_days r ON r.site_id = g.site_id AND r.date BETWEEN g.date - 6 AND g.date + 6 AND vv < 0 AND vh < 0
QUALIFY row_number() OVER (PARTITION BY g.site_id, g.date ORDER BY abs(r.date - g.date), r.date) = 1
