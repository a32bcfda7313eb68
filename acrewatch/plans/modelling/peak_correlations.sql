-- The correlation and the least-squares line of every ordered pair among yield, the peaks and their fusion.
WITH cells AS (
    SELECT row_id, unnest(['yield_bu_acre', 'max_ndvi', 'max_rvi', 'max_temp', 'fusion']) AS measure,
        unnest([
            CASE WHEN isfinite(x) THEN x END FOR x IN [yield_bu_acre, max_ndvi, max_rvi, max_temp, max_ndvi * max_rvi]
        ]) AS value
    FROM (SELECT * FROM annual_archive WHERE isfinite(yield_bu_acre) UNION ALL BY NAME SELECT NULL AS row_id)
)
SELECT x.measure AS measure_x, y.measure AS measure_y, count(x.value + y.value) AS n,
    nullif(corr(y.value, x.value), 'NaN') AS correlation,
    CASE WHEN correlation IS NOT NULL AND y.measure = 'yield_bu_acre' THEN {
        'slope': regr_slope(y.value, x.value), 'intercept': regr_intercept(y.value, x.value), 'r2': correlation ** 2
    } END AS line
FROM cells x JOIN cells y ON x.row_id IS NOT DISTINCT FROM y.row_id
GROUP BY x.measure, y.measure
