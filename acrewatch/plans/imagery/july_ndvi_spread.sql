-- uses: site_optical_pixels
SELECT site_id, year(date)::INT AS year, count(*) AS pixels,
    quantile_cont(ndvi, 0.1) AS p10, quantile_cont(ndvi, 0.5) AS median, quantile_cont(ndvi, 0.9) AS p90
FROM site_optical_pixels
WHERE cloud_pct < 50 AND ndvi IS NOT NULL AND month(date) = 7
GROUP BY ALL
