-- uses: daily_observations
WITH seen AS (
    SELECT site_id, 'optical' AS sensor, date FROM daily_observations WHERE ndvi IS NOT NULL
    UNION ALL SELECT site_id, 'radar', date FROM daily_observations WHERE vv IS NOT NULL AND vh IS NOT NULL
    UNION ALL SELECT site_id, 'weather', date FROM daily_observations WHERE temp_c IS NOT NULL
),
steps AS (
    SELECT site_id, sensor, date AS last_seen, lead(date) OVER (PARTITION BY site_id, sensor ORDER BY date) AS next_seen
    FROM seen
)
SELECT *, (next_seen - last_seen)::INT AS gap_days,
    len([d FOR d IN generate_series(last_seen + 1, next_seen - 1, INTERVAL 1 DAY) IF month(d) = 7])::INT AS july_days
FROM steps
WHERE next_seen - last_seen > 30
