-- uses: site_radar_pixels
SELECT site_id, scene_id, date, pixels, rvi_db, CASE WHEN isfinite(ratio) THEN ratio END AS rvi_power
FROM (
    SELECT site_id, scene_id, date, count(*) AS pixels,
        4 * avg(vh) / nullif(avg(vv) + avg(vh), 0) AS rvi_db,
        4 * avg(pow(10, vh / 10)) / (avg(pow(10, vv / 10)) + avg(pow(10, vh / 10))) AS ratio
    FROM site_radar_pixels WHERE vv IS NOT NULL AND vh IS NOT NULL GROUP BY ALL
)
