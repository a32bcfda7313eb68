-- uses: merge_weather_revisions
SELECT lon, lat, year(ts AT TIME ZONE 'UTC')::INT AS year, count(*) AS days,
    sum(least(greatest(coalesce(temperature_2m - 273.15e0, 10), 10), 30) - 10) AS gdd,
    sum(coalesce(total_precipitation_sum * 1000, 0)) AS precip_mm
FROM merge_weather_revisions
WHERE month(ts AT TIME ZONE 'UTC') BETWEEN 5 AND 9
GROUP BY ALL
