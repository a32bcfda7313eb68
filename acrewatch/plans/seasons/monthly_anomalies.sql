-- uses: monthly_report
WITH known AS (
    SELECT site_id, date, measure, value FROM monthly_report UNPIVOT (value FOR measure IN (ndvi, temp_c, precip_mm))
)
SELECT a.site_id, a.date, a.measure, a.value, count(b.value) AS baseline_years, avg(b.value) AS baseline_mean,
    CASE WHEN count(b.value) >= 3 AND stddev_samp(b.value) >= 1e-5
        THEN (a.value - avg(b.value)) / stddev_samp(b.value) END AS z_score
FROM known a
LEFT JOIN known b ON a.site_id = b.site_id AND a.measure = b.measure AND month(a.date) = month(b.date) AND a.date != b.date
GROUP BY a.site_id, a.date, a.measure, a.value
