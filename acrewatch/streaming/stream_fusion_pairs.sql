WITH o AS (SELECT scene_id, tile, ts, min(ingested_at) AS arrived FROM optical_pixels WHERE cloud_pct < 50 GROUP BY ALL),
r AS (SELECT scene_id, tile, ts, min(ingested_at) AS arrived FROM radar_pixels GROUP BY ALL)
SELECT tile, o.scene_id AS optical_scene_id, o.ts AS optical_ts, r.scene_id AS radar_scene_id, r.ts AS radar_ts,
    greatest(o.arrived, r.arrived) AS ready_at
FROM o JOIN r USING (tile)
WHERE abs(epoch_us(o.ts) - epoch_us(r.ts)) <= 72 * 3600000000
