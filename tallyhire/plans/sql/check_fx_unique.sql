-- uses: fx_rate_monthly
SELECT month_start_date, currency_code, count(*) AS n FROM fx_rate_monthly GROUP BY 1, 2 HAVING count(*) > 1
