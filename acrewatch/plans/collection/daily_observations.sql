-- uses: optical_scene_means, radar_scene_means, weather_scene_means
WITH o AS (SELECT site_id, date, count(*) AS n, avg(ndvi) AS ndvi FROM optical_scene_means GROUP BY ALL),
r AS (SELECT site_id, date, count(*) AS n, avg(vv) AS vv, avg(vh) AS vh FROM radar_scene_means GROUP BY ALL),
w AS (
    SELECT site_id, date, count(*) AS n, avg(temp_c) AS temp_c, avg(precip_mm) AS precip_mm
    FROM weather_scene_means GROUP BY ALL
)
SELECT site_id, date,
    coalesce(o.n, 0) AS optical_scenes, coalesce(r.n, 0) AS radar_scenes, coalesce(w.n, 0) AS weather_scenes,
    ndvi, vv, vh, temp_c, precip_mm
FROM o FULL JOIN r USING (site_id, date) FULL JOIN w USING (site_id, date)
