-- Optical rows of the study period, of any cloud cover, with their UTC day and greenness.
SELECT *,
    (ts AT TIME ZONE 'UTC')::DATE AS date,
    CASE WHEN isfinite(b4) AND isfinite(b8) AND b4 >= 0 AND b8 >= 0 AND b4 + b8 > 0
        THEN (b8 - b4) / (b8 + b4) END AS ndvi
FROM optical_pixels
WHERE ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'
