-- uses: yield_report
SELECT count(*) AS n,
    1 - avg(error * error) / nullif(var_pop(actual), 0) AS r2,
    CASE WHEN r2 IS NOT NULL THEN regr_slope(predicted, actual) END AS slope,
    CASE WHEN r2 IS NOT NULL THEN regr_intercept(predicted, actual) END AS intercept,
    least(min(actual), min(predicted)) AS range_min,
    greatest(max(actual), max(predicted)) AS range_max
FROM yield_report
