-- uses: monthly_report
SELECT * FROM monthly_report
