-- uses: clear_pixels, radar_readings
WITH o AS (
    SELECT floor(lon * 100)::BIGINT AS cell_x, floor(lat * 100)::BIGINT AS cell_y, year,
        count(*) AS optical_rows, avg(ndvi) AS ndvi
    FROM clear_pixels WHERE month(date) = 7 GROUP BY ALL
),
r AS (
    SELECT floor(lon * 100)::BIGINT AS cell_x, floor(lat * 100)::BIGINT AS cell_y, year(date)::INT AS year,
        count(*) AS radar_rows, 4 * avg(vh) / nullif(avg(vv) + avg(vh), 0) AS rvi
    FROM radar_readings WHERE month(date) = 7 AND vv IS NOT NULL AND vh IS NOT NULL GROUP BY ALL
)
SELECT cell_x, cell_y, year, optical_rows, radar_rows, ndvi, rvi, ndvi * rvi AS fusion
FROM o JOIN r USING (cell_x, cell_y, year)
