-- uses: daily_series, site_counties
SELECT site_id, county_name, date,
    unnest(['NDVI', 'RVI', 'VH', 'Temp_C', 'Precip_mm']) AS measure,
    unnest([ndvi, rvi, vh, temp_c, precip_mm]) AS value
FROM daily_series JOIN site_counties USING (site_id)
