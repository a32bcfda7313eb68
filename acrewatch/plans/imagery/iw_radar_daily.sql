-- uses: site_radar_pixels
SELECT site_id, date, count(*) AS scenes, avg(m.vv) AS vv, avg(m.vh) AS vh,
    4 * avg(m.vh) / nullif(avg(m.vv) + avg(m.vh), 0) AS rvi
FROM (
    SELECT site_id, scene_id, date, avg(vv) AS vv, avg(vh) AS vh
    FROM site_radar_pixels WHERE instrument_mode = 'IW' GROUP BY ALL
) m
GROUP BY site_id, date
