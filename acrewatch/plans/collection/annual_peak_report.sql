-- uses: annual_summary
SELECT a.site_id, a.year, a.yield AS usda_yield_bu_acre,
    max_ndvi, min(date) FILTER (max_ndvi - ndvi <= 1e-9) AS max_ndvi_date,
    max_rvi,
    max_temp AS max_temp_c, min(date) FILTER (max_temp - temp_c <= 1e-9) AS max_temp_date
FROM annual_summary a
JOIN daily_series d ON d.site_id = a.site_id AND year(d.date) = a.year
GROUP BY ALL
