-- uses: county_edges
WITH sides AS (
    SELECT DISTINCT county_id, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM county_edges WHERE x1 != x2 OR y1 != y2
)
SELECT a.county_id AS county_a, b.county_id AS county_b, count(*) AS shared_edges,
    sum(list_distance(p, q)) AS border_length
FROM sides a JOIN sides b USING (p, q)
WHERE a.county_id < b.county_id
GROUP BY ALL
