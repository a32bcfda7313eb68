-- uses: daily_heat
SELECT site_id, year,
    count(temp_c) FILTER (month(date) BETWEEN 5 AND 9) AS season_days,
    coalesce(sum(heat) FILTER (month(date) BETWEEN 5 AND 9), 0) AS gdd
FROM daily_heat
GROUP BY ALL
