-- uses: site_boxes
WITH RECURSIVE usable AS (SELECT * FROM site_boxes WHERE xmin >= -180 AND xmax <= 180 AND ymin >= -90 AND ymax <= 90),
linked AS (
    SELECT a.site_id, b.site_id AS other
    FROM usable a JOIN usable b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
),
reached (site_id, origin) AS (
    SELECT site_id, site_id FROM linked GROUP BY site_id HAVING site_id = min(other)
    UNION
    SELECT other, origin FROM reached JOIN linked USING (site_id)
)
SELECT site_id, links, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT site_id, count(*) - 1 AS links FROM linked GROUP BY site_id)
JOIN (SELECT site_id, min(origin) AS group_id FROM reached GROUP BY site_id) USING (site_id)
