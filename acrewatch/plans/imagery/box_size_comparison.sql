-- uses: site_optical_pixels
WITH boxes (box, half) AS (VALUES ('small', 0.01e0), ('standard', 0.03e0)),
means AS (
    SELECT site_id, box, scene_id, date, avg(ndvi) AS ndvi
    FROM site_optical_pixels
    JOIN boxes ON lon BETWEEN site_lon - half AND site_lon + half AND lat BETWEEN site_lat - half AND site_lat + half
    WHERE cloud_pct < 50 AND ndvi IS NOT NULL GROUP BY ALL
)
SELECT site_id, year(date)::INT AS year, box, count(*) AS days, max(ndvi) AS max_ndvi,
    avg(ndvi) FILTER (month(date) = 7) AS july_ndvi
FROM (SELECT site_id, box, date, avg(ndvi) AS ndvi FROM means GROUP BY ALL)
GROUP BY ALL
