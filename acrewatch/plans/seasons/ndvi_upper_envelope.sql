-- uses: green_days
WITH RECURSIVE lifted (site_id, date, ndvi, envelope, passes) AS (
    SELECT site_id, date, ndvi, ndvi, 0 FROM green_days
    UNION ALL
    SELECT site_id, date, ndvi,
        CASE WHEN count(*) OVER near = 3 THEN greatest(ndvi, avg(envelope) OVER near) ELSE ndvi END, passes + 1
    FROM lifted WHERE passes < 5
    WINDOW near AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
)
SELECT site_id, date, ndvi, envelope FROM lifted WHERE passes = 5
