-- The daily series with each day's growing degree days, 0 without a temperature.
-- uses: daily_series
SELECT *, year(date)::INT AS year,
    CASE WHEN temp_c IS NULL THEN 0 ELSE least(greatest(temp_c, 10), 30) - 10 END AS heat
FROM daily_series
