-- uses: stage_transactions, fx_rate_monthly
SELECT t.document_no, t.currency_code, t.document_date
FROM stage_transactions t
WHERE NOT EXISTS (
    SELECT 1 FROM fx_rate_monthly f
    WHERE f.currency_code = t.currency_code AND f.month_start_date = date_trunc('month', t.document_date)
      AND f.rate_per_gbp IS NOT NULL
)
