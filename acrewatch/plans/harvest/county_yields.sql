-- uses: deciding_yields
SELECT state_name, county_name, year, yield FROM deciding_yields
