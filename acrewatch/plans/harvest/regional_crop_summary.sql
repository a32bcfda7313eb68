-- uses: annual_summary
WITH placed AS (
    SELECT year, coalesce(state_name, 'UNKNOWN') AS state, county_name AS county, july_ndvi,
        CASE WHEN site_id = min(site_id) OVER (PARTITION BY year, state_name, county_name) THEN yield END AS yield_once
    FROM annual_summary JOIN site_counties USING (site_id)
),
scoped AS (
    SELECT *, unnest(['county', 'state', 'all']) AS scope,
        unnest([state, state, 'ALL']) AS state_name, unnest([county, 'ALL', 'ALL']) AS county_name
    FROM placed
)
SELECT year, scope, state_name, county_name, count(*) AS sites, avg(july_ndvi) FILTER (july_ndvi > 0) AS july_ndvi,
    count(yield_once) AS yield_counties, avg(yield_once) AS mean_yield
FROM scoped
GROUP BY ALL
