-- uses: daily_heat
SELECT site_id, date,
    sum(heat) FILTER (month(date) >= 5) OVER this_year AS gdd_to_date,
    sum(precip_mm) FILTER (month(date) >= 5) OVER this_year AS precip_to_date,
    sum(precip_mm) OVER (PARTITION BY site_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING) AS precip_30d
FROM daily_heat
WINDOW this_year AS (PARTITION BY site_id, year ORDER BY date)
QUALIFY month(date) BETWEEN 5 AND 9
