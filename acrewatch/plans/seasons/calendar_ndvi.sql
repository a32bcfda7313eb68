-- uses: green_days
WITH calendar AS (
    SELECT site_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM green_days GROUP BY site_id
)
SELECT c.site_id, c.date,
    CASE WHEN a.date = b.date THEN a.ndvi
        ELSE (a.ndvi * (b.date - c.date) + b.ndvi * (c.date - a.date)) / (b.date - a.date) END AS ndvi,
    a.date = b.date AS observed,
    (b.date - a.date)::INT AS gap_days
FROM calendar c
ASOF JOIN green_days a ON a.site_id = c.site_id AND c.date >= a.date
ASOF JOIN green_days b ON b.site_id = c.site_id AND c.date <= b.date
