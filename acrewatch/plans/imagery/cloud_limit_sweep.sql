-- uses: site_optical_pixels
WITH limits (cloud_limit) AS (VALUES (10), (30), (50), (70), (90)),
means AS (
    SELECT site_id, cloud_limit, scene_id, date, avg(ndvi) AS ndvi
    FROM site_optical_pixels JOIN limits ON cloud_pct < cloud_limit
    WHERE ndvi IS NOT NULL GROUP BY ALL
)
SELECT site_id, year(date)::INT AS year, cloud_limit, count(*) AS days,
    count(*) FILTER (month(date) = 7) AS july_days, avg(ndvi) FILTER (month(date) = 7) AS july_ndvi
FROM (SELECT site_id, cloud_limit, date, avg(ndvi) AS ndvi FROM means GROUP BY ALL)
GROUP BY ALL
