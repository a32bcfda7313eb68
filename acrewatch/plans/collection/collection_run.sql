-- uses: annual_summary, monthly_report
SELECT 'raw_combined_data' AS table_name, count(*) AS row_count, count(DISTINCT site_id) AS site_count,
    min(year(date))::INT AS first_year, max(year(date))::INT AS last_year, avg(ndvi) AS mean_ndvi
FROM daily_series
UNION ALL
SELECT 'monthly_data', count(*), count(DISTINCT site_id), min(year(date))::INT, max(year(date))::INT, avg(ndvi)
FROM monthly_report
UNION ALL
SELECT 'annual_summary', count(*), count(DISTINCT site_id), min(year), max(year), avg(july_ndvi)
FROM annual_summary
