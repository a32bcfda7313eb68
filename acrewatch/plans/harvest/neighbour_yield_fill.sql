-- uses: county_yields, county_neighbours
WITH RECURSIVE borders (source, county_id) AS (
    SELECT county_a, county_b FROM county_neighbours UNION ALL SELECT county_b, county_a FROM county_neighbours
),
filled (county_id, year, yield, hops) USING KEY (county_id, year) AS (
    SELECT county_id, year, yield, 0
    FROM boundaries b JOIN county_yields y ON y.state_name = upper(b.state_name) AND y.county_name = upper(b.county_name)
    UNION ALL
    SELECT b.county_id, f.year, avg(f.yield), max(f.hops) + 1
    FROM filled f JOIN borders b ON b.source = f.county_id
    ANTI JOIN recurring.filled done ON done.county_id = b.county_id AND done.year = f.year
    GROUP BY b.county_id, f.year
)
SELECT county_id, year, yield, hops
FROM (SELECT county_id, unnest(generate_series(2015, 2023))::INT AS year FROM boundaries)
LEFT JOIN filled USING (county_id, year)
