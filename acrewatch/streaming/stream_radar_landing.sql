SELECT scene_id, tile, ts, lon, lat, instrument_mode,
    CASE WHEN isfinite(vv) THEN vv END AS vv, CASE WHEN isfinite(vh) THEN vh END AS vh, ingested_at
FROM radar_pixels
QUALIFY row_number() OVER (PARTITION BY scene_id, lon, lat ORDER BY ingested_at) = 1
