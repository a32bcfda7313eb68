-- uses: annual_summary, monthly_report
WITH pairs AS (
    SELECT month(date) AS month, measure, value, yield
    FROM (SELECT * FROM monthly_report UNPIVOT (value FOR measure IN (ndvi, rvi, vh, temp_c, precip_mm))) m
    JOIN annual_summary a ON a.site_id = m.site_id AND a.year = year(m.date)
    WHERE yield IS NOT NULL
),
fitted AS (
    SELECT month, measure, count(*) AS n, corr(yield, value) AS r, regr_slope(yield, value) AS rise,
        max(value) - min(value) > 1e-13 * max(abs(value)) AND min(yield) < max(yield) AS varies
    FROM pairs GROUP BY ALL
)
SELECT month::INT AS month, measure, coalesce(n, 0) AS n,
    CASE WHEN varies THEN r END AS correlation, CASE WHEN varies THEN rise END AS slope
FROM (SELECT month, unnest(['ndvi', 'rvi', 'vh', 'temp_c', 'precip_mm']) AS measure FROM range(1, 13) months (month))
LEFT JOIN fitted USING (month, measure)
