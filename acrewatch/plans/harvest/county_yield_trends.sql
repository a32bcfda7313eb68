-- uses: county_yields
WITH lines AS (
    SELECT state_name, county_name, count(*) AS years, avg(yield) AS level, avg(year) AS middle,
        CASE WHEN count(*) >= 3 THEN regr_slope(yield, year) END AS rise
    FROM county_yields GROUP BY ALL
)
SELECT state_name, county_name, year, yield, years, round(rise, 9) AS slope,
    level + rise * (year - middle) AS trend_yield,
    CASE WHEN trend_yield > 0 THEN yield / trend_yield END AS relative_yield
FROM county_yields JOIN lines USING (state_name, county_name)
