-- uses: yield_report
SELECT year_loc, count(*) AS n, avg(error) AS mean_error FROM yield_report GROUP BY year_loc
