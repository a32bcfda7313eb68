-- uses: weather_scene_means
WITH days AS (SELECT site_id, date, avg(temp_c) AS temp_c, avg(precip_mm) AS rain FROM weather_scene_means GROUP BY ALL),
dry AS (
    SELECT *, lag(date) OVER (PARTITION BY site_id ORDER BY date) IS DISTINCT FROM date - 1 AS starts
    FROM days WHERE rain < 1 AND month(date) BETWEEN 5 AND 9
)
SELECT site_id, start_date, max(date) AS end_date, count(*)::INT AS days, max(temp_c) AS max_temp_c
FROM (SELECT *, max(date) FILTER (starts) OVER (PARTITION BY site_id ORDER BY date) AS start_date FROM dry)
GROUP BY site_id, start_date
HAVING count(*) >= 10
