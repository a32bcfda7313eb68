-- uses: peak_correlations
SELECT measure_x, measure_y, n, correlation, unnest(CASE WHEN measure_x IN ('max_ndvi', 'max_temp') THEN line END)
FROM peak_correlations
WHERE measure_x IN ('yield_bu_acre', 'max_ndvi', 'max_temp') AND measure_y IN ('yield_bu_acre', 'max_ndvi', 'max_temp')
