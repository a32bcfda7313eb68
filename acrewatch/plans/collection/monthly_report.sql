-- uses: daily_series
SELECT site_id, date_trunc('month', d.date)::DATE AS date,
    avg(temp_c) AS temp_c, sum(precip_mm) AS precip_mm, avg(ndvi) AS ndvi, avg(rvi) AS rvi, avg(vh) AS vh
FROM daily_series d
GROUP BY 1, 2
