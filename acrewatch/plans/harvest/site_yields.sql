-- uses: site_counties, county_yields
SELECT site_id, state_name, county_name, year, yield
FROM site_counties JOIN county_yields USING (state_name, county_name)
