-- uses: standardized_fit
WITH scored AS (
    SELECT row_id, yield_bu_acre AS actual, (
        SELECT intercept + ndvi_impact * z_ndvi + rvi_impact * z_rvi + gdd_impact * z_gdd FROM standardized_fit
    ) AS predicted
    FROM standardized_features
)
SELECT row_id, location_key, crop_year, crop_year || ' (' || location_key[1:5] || ')' AS year_loc,
    actual, predicted, predicted - actual AS error
FROM scored JOIN annual_archive USING (row_id)
