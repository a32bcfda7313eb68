-- uses: daily_heat
WITH wanted AS (SELECT site_id, year, unnest([5, 6, 7, 8, 9]) AS month FROM daily_heat GROUP BY site_id, year)
SELECT w.site_id, w.year, w.month, count(date) AS days,
    CASE WHEN count(date) = 0 THEN 0 ELSE avg(ndvi) END AS ndvi,
    CASE WHEN count(date) = 0 THEN 0 ELSE avg(rvi) END AS rvi,
    avg(temp_c) AS temp_c, coalesce(sum(precip_mm), 0) AS precip_mm, coalesce(sum(heat), 0) AS gdd
FROM wanted w LEFT JOIN daily_heat d ON d.site_id = w.site_id AND d.year = w.year AND month(date) = w.month
GROUP BY ALL
