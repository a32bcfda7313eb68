-- uses: peak_correlations
SELECT measure_x, measure_y, n, correlation, unnest(CASE WHEN measure_x IN ('max_rvi', 'fusion') THEN line END)
FROM peak_correlations
