SELECT location_key, crop_year,
    CASE WHEN isfinite(yield_bu_acre) THEN yield_bu_acre END AS yield_bu_acre,
    CASE WHEN isfinite(july_ndvi) THEN july_ndvi END AS july_ndvi,
    CASE WHEN isfinite(july_rvi) THEN july_rvi END AS july_rvi,
    CASE WHEN isfinite(july_precip) THEN july_precip END AS july_precip,
    CASE WHEN isfinite(july_gdd) THEN july_gdd END AS july_gdd,
    CASE WHEN isfinite(max_ndvi) THEN max_ndvi END AS max_ndvi,
    CASE WHEN isfinite(max_rvi) THEN max_rvi END AS max_rvi,
    CASE WHEN isfinite(max_temp) THEN max_temp END AS max_temp
FROM annual_archive
