SELECT scene_id, lon, lat, ts,
    CASE WHEN isfinite(temperature_2m) THEN temperature_2m END AS temperature_2m,
    CASE WHEN isfinite(total_precipitation_sum) THEN total_precipitation_sum END AS total_precipitation_sum,
    ingested_at,
    count(DISTINCT ingested_at) OVER (PARTITION BY scene_id, lon, lat) AS versions
FROM weather_cells
QUALIFY row_number() OVER (PARTITION BY scene_id, lon, lat ORDER BY ingested_at DESC) = 1
