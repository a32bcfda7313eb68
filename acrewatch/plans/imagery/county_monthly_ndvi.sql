-- uses: clear_pixels, county_edges
WITH inside AS (
    SELECT lon, lat, county_id
    FROM (SELECT DISTINCT lon, lat FROM clear_pixels)
    JOIN county_edges ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    WHERE lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT county_id, date_trunc('month', date)::DATE AS month, count(*) AS pixels,
    count(DISTINCT scene_id) AS scenes, avg(ndvi) AS ndvi
FROM clear_pixels JOIN (SELECT lon, lat, min(county_id) AS county_id FROM inside GROUP BY ALL) USING (lon, lat)
GROUP BY ALL
