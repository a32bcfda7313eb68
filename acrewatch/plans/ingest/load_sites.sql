-- uses: site_boxes
WITH usable AS (
    SELECT *, min(site_id) OVER (PARTITION BY lon, lat) AS first_site_id
    FROM site_boxes
    WHERE xmin >= -180 AND xmax <= 180 AND ymin >= -90 AND ymax <= 90
)
SELECT site_id,
    CASE WHEN u.site_id IS NOT NULL THEN 'ok'
        WHEN isfinite(s.lon) AND isfinite(s.lat) THEN 'out_of_range'
        ELSE 'missing_coordinate' END AS status,
    u.lon::VARCHAR || '_' || u.lat::VARCHAR AS location,
    xmin, ymin, xmax, ymax, first_site_id
FROM sites s LEFT JOIN usable u USING (site_id)
