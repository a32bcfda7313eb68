-- The corn yield of each county and year that has one, with the response that gave it.
-- uses: corn_yield_records
SELECT state_name, county_name, year, value_number AS yield, response_id
FROM corn_yield_records
WHERE year BETWEEN 2015 AND 2023 AND state_name IS NOT NULL AND county_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_name, county_name, year ORDER BY response_id DESC, record_idx) = 1
    AND value_number IS NOT NULL
