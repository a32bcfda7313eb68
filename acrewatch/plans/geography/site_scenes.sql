-- uses: site_boxes
SELECT DISTINCT site_id, scene_id, sensor, (ts AT TIME ZONE 'UTC')::DATE AS date,
    f.xmin <= s.xmin AND f.ymin <= s.ymin AND f.xmax >= s.xmax AND f.ymax >= s.ymax AS covers_box
FROM site_boxes s
JOIN scenes f ON f.xmin <= s.xmax AND s.xmin <= f.xmax AND f.ymin <= s.ymax AND s.ymin <= f.ymax
WHERE ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    AND isfinite(f.xmin) AND isfinite(f.ymin) AND isfinite(f.xmax) AND isfinite(f.ymax)
    AND f.xmin <= f.xmax AND f.ymin <= f.ymax
    AND (sensor != 'optical' OR cloud_pct < 50)
