-- uses: stage_transactions, stage_fx_rates, fact_fee_transaction
SELECT t.currency_code, date_trunc('month', t.document_date)::DATE AS month_start, count(*) AS documents, sum(t.net_amount_local) AS income_local,
       sum(f.netamountgbp) AS income_monthly_rate, sum(t.daily) AS income_daily_rate, sum(t.daily - f.netamountgbp) AS difference_gbp
FROM (
    SELECT d.*, CASE WHEN d.currency_code = 'GBP' THEN d.net_amount_local::DOUBLE
                ELSE round(d.net_amount_local::DOUBLE / r.rate_per_gbp, 2) END AS daily
    FROM stage_transactions d ASOF LEFT JOIN stage_fx_rates r ON d.currency_code = r.currency_code AND d.document_date >= r.rate_date
) t JOIN fact_fee_transaction f USING (document_no)
GROUP BY 1, 2
