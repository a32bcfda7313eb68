-- uses: calendar_ndvi
WITH dated AS (SELECT *, year(date)::INT AS year FROM calendar_ndvi),
levels AS (
    SELECT site_id, year, count(*) AS days, (min(ndvi) + max(ndvi)) / 2 AS threshold, max(ndvi) AS peak
    FROM dated GROUP BY ALL
),
seasons AS (
    SELECT site_id, year, days, threshold,
        min(date) FILTER (ndvi >= threshold - 1e-9) AS green_up,
        min(date) FILTER (ndvi >= peak - 1e-9) AS peak_date,
        max(date) FILTER (ndvi >= threshold - 1e-9) AS fade
    FROM levels JOIN dated USING (site_id, year) GROUP BY ALL
)
SELECT seasons.*, sum(ndvi) AS season_ndvi
FROM seasons JOIN dated USING (site_id, year)
WHERE date BETWEEN green_up AND fade
GROUP BY ALL
