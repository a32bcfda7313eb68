-- uses: daily_series, site_counties
WITH julys AS (
    SELECT site_id, year(date)::INT AS year, avg(ndvi) AS july_ndvi
    FROM daily_series WHERE month(date) = 7 GROUP BY ALL HAVING july_ndvi > 0
),
compared AS (
    SELECT a.*, avg(b.july_ndvi) AS usual_ndvi
    FROM julys a JOIN julys b ON a.site_id = b.site_id AND a.year != b.year
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT state_name, year,
    row_number() OVER (PARTITION BY state_name, year ORDER BY round(july_ndvi / usual_ndvi, 9), site_id)::INT AS place,
    site_id, july_ndvi, usual_ndvi, july_ndvi / usual_ndvi AS ratio
FROM compared JOIN site_counties USING (site_id)
WHERE state_name IS NOT NULL
QUALIFY place <= 5
