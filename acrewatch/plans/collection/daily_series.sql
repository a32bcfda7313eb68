-- uses: daily_observations
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date) AS i
    FROM daily_observations
    WHERE site_id IN (SELECT site_id FROM optical_scene_means) AND site_id IN (SELECT site_id FROM radar_scene_means)
),
cells AS (
    SELECT site_id, date, i, measure, value
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR measure IN (ndvi, vv, vh, temp_c, precip_mm))
),
known AS (SELECT * FROM cells WHERE value IS NOT NULL),
filled AS (
    SELECT c.site_id, c.date, c.measure,
        CASE WHEN b.i > a.i THEN a.value + (b.value - a.value) / (b.i - a.i) * (c.i - a.i) ELSE a.value END AS value
    FROM cells c
    ASOF LEFT JOIN known a ON a.site_id = c.site_id AND a.measure = c.measure AND c.i >= a.i
    ASOF LEFT JOIN known b ON b.site_id = c.site_id AND b.measure = c.measure AND c.i <= b.i
)
SELECT site_id, date,
    max(value) FILTER (measure = 'ndvi') AS ndvi,
    max(value) FILTER (measure = 'vv') AS vv,
    max(value) FILTER (measure = 'vh') AS vh,
    max(value) FILTER (measure = 'temp_c') AS temp_c,
    coalesce(max(value) FILTER (measure = 'precip_mm'), 0) AS precip_mm,
    4 * vh / nullif(vv + vh, 0) AS rvi
FROM filled
GROUP BY site_id, date
