-- Radar rows of the study period, with their UTC day and finite bands.
SELECT scene_id, lon, lat, instrument_mode,
    (ts AT TIME ZONE 'UTC')::DATE AS date,
    CASE WHEN isfinite(vv) THEN vv END AS vv,
    CASE WHEN isfinite(vh) THEN vh END AS vh
FROM radar_pixels
WHERE ts >= TIMESTAMPTZ '2015-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'
