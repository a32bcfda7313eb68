-- uses: annual_summary
WITH delivered AS (
    SELECT lon, lat, ts, ingested_at FROM optical_pixels WHERE cloud_pct < 50
    UNION ALL SELECT lon, lat, ts, ingested_at FROM radar_pixels
    UNION ALL SELECT lon, lat, ts, ingested_at FROM weather_cells
),
touched AS (
    SELECT site_id
    FROM site_boxes s
    JOIN delivered p ON p.lon BETWEEN s.xmin AND s.xmax AND p.lat BETWEEN s.ymin AND s.ymax
    WHERE ingested_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
        AND ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT *, site_id IN (SELECT site_id FROM touched) AS refreshed
FROM annual_summary
