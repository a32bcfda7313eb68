-- The box around each site that has finite coordinates.
SELECT site_id, lon, lat, lon - 0.03e0 AS xmin, lat - 0.03e0 AS ymin, lon + 0.03e0 AS xmax, lat + 0.03e0 AS ymax
FROM sites
WHERE isfinite(lon) AND isfinite(lat)
