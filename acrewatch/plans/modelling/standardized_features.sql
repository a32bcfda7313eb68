SELECT row_id, yield_bu_acre,
    (july_ndvi - avg(july_ndvi) OVER ()) / nullif(stddev_samp(july_ndvi) OVER (), 0) AS z_ndvi,
    (july_rvi - avg(july_rvi) OVER ()) / nullif(stddev_samp(july_rvi) OVER (), 0) AS z_rvi,
    (july_gdd - avg(july_gdd) OVER ()) / nullif(stddev_samp(july_gdd) OVER (), 0) AS z_gdd
FROM annual_archive
WHERE isfinite(yield_bu_acre) AND isfinite(july_ndvi) AND isfinite(july_rvi) AND isfinite(july_gdd)
