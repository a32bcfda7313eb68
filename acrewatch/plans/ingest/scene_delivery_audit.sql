-- uses: feed_rows
WITH listed AS (SELECT DISTINCT sensor, scene_id FROM scenes),
delivered AS (
    SELECT sensor, scene_id, count(*) AS n, count(DISTINCT (lon, lat)) AS places, count(DISTINCT ingested_at) AS times,
        min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM feed_rows WHERE sensor != 'weather' GROUP BY ALL
)
SELECT sensor, scene_id,
    CASE WHEN n IS NULL THEN 'not_delivered' WHEN listed.sensor IS NULL THEN 'not_listed' ELSE 'delivered' END AS status,
    coalesce(n, 0) AS row_count, coalesce(places, 0) AS positions, coalesce(times, 0) AS deliveries,
    first_ingested_at, last_ingested_at
FROM listed FULL JOIN delivered USING (sensor, scene_id)
