-- uses: county_edges
WITH inside AS (
    SELECT site_id, county_id
    FROM sites JOIN county_edges ON (y1 > lat) != (y2 > lat) AND lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
    WHERE isfinite(lon) AND isfinite(lat)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT site_id, county_id, upper(state_name) AS state_name, coalesce(upper(county_name), 'UNKNOWN') AS county_name
FROM sites
LEFT JOIN (SELECT site_id, min(county_id) AS county_id FROM inside GROUP BY site_id) USING (site_id)
LEFT JOIN boundaries USING (county_id)
