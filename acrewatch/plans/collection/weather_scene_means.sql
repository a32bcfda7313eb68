-- uses: site_boxes
SELECT site_id, scene_id, (ts AT TIME ZONE 'UTC')::DATE AS date,
    count(*) AS cells,
    avg(temperature_2m) FILTER (isfinite(temperature_2m)) - 273.15e0 AS temp_c,
    avg(total_precipitation_sum) FILTER (isfinite(total_precipitation_sum)) * 1000 AS precip_mm
FROM site_boxes s
JOIN weather_cells p ON p.lon BETWEEN s.xmin AND s.xmax AND p.lat BETWEEN s.ymin AND s.ymax
WHERE ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'
GROUP BY ALL
