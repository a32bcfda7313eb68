-- uses: daily_series, site_counties, county_yields
WITH years AS (
    SELECT site_id, year(date)::INT AS year, max(ndvi) AS max_ndvi, max(rvi) AS max_rvi, max(temp_c) AS max_temp
    FROM daily_series GROUP BY ALL
),
julys AS (
    SELECT site_id, year(date)::INT AS year, avg(ndvi) AS ndvi, avg(rvi) AS rvi, sum(precip_mm) AS precip,
        sum(least(greatest(temp_c, 10), 30) - 10) FILTER (temp_c IS NOT NULL) AS gdd
    FROM daily_series WHERE month(date) = 7 GROUP BY ALL
)
SELECT site_id, lon::VARCHAR || '_' || lat::VARCHAR AS location, year, yield,
    CASE WHEN j.site_id IS NULL THEN 0 ELSE j.ndvi END AS july_ndvi,
    CASE WHEN j.site_id IS NULL THEN 0 ELSE j.rvi END AS july_rvi,
    coalesce(j.precip, 0) AS july_precip,
    coalesce(j.gdd, 0) AS july_gdd,
    max_ndvi, max_rvi, max_temp
FROM years
LEFT JOIN julys j USING (site_id, year)
JOIN sites USING (site_id)
JOIN site_counties USING (site_id)
LEFT JOIN county_yields USING (state_name, county_name, year)
