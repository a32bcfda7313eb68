-- Every edge of every ring, as drawn, including the one from the last vertex to the first.
WITH rings AS (SELECT county_id, unnest(rings) AS ring FROM boundaries),
ends AS (SELECT county_id, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b FROM rings)
SELECT county_id, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
FROM ends
