-- uses: feed_rows
SELECT sensor, date_trunc('week', ingested_at AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS row_count,
    count(*) FILTER ((isfinite(a) AND isfinite(b)) IS NOT TRUE) AS missing_rows,
    count(*) FILTER (epoch_us(ingested_at) - epoch_us(ts) > 168 * 3600000000) AS late_rows,
    min(ts) AS oldest_ts
FROM feed_rows
GROUP BY ALL
