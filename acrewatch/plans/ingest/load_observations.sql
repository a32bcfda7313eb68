-- uses: feed_rows
SELECT sensor, year(ts AT TIME ZONE 'UTC')::INT AS year,
    CASE WHEN ts < TIMESTAMPTZ '2015-04-01 00:00:00+00' OR ts >= TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 'out_of_period'
        WHEN sensor = 'optical' AND (cloud_pct < 50) IS NOT TRUE THEN 'cloudy'
        WHEN (isfinite(a) AND isfinite(b)) IS NOT TRUE THEN 'missing_measure'
        WHEN sensor = 'optical' AND (a < 0 OR b < 0) THEN 'negative_band'
        ELSE 'accepted' END AS outcome,
    count(*) AS row_count,
    count(DISTINCT scene_id) AS scene_count
FROM feed_rows
GROUP BY ALL
