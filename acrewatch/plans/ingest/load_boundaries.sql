WITH measured AS (
    SELECT *, [v.lon FOR v IN flatten(rings)] AS lons, [v.lat FOR v IN flatten(rings)] AS lats FROM boundaries
)
SELECT county_id, upper(state_name) AS state_name, coalesce(upper(county_name), 'UNKNOWN') AS county_name,
    CASE WHEN coalesce(len(lons), 0) = 0 THEN 'no_geometry'
        WHEN list_min([len(list_distinct(ring)) FOR ring IN rings]) < 3 THEN 'degenerate'
        WHEN list_bool_or([ring[1] != ring[-1] FOR ring IN rings]) THEN 'unclosed'
        ELSE 'ok' END AS status,
    coalesce(len(rings), 0)::INT AS ring_count,
    coalesce(len(lons), 0)::INT AS vertex_count,
    list_min(lons) AS xmin, list_min(lats) AS ymin, list_max(lons) AS xmax, list_max(lats) AS ymax
FROM measured
