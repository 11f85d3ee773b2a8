-- uses: fact_fee_transaction
WITH off AS (
    SELECT CAST(row_number() OVER (ORDER BY office_name) AS INTEGER) AS k, office_name, region FROM ref_offices
    UNION ALL SELECT -1, 'Unknown', 'Unknown'
)
SELECT o.office_name, o.region, sum(f.netamountgbp) AS income
FROM fact_fee_transaction f LEFT JOIN off o ON o.k = f.officekey
GROUP BY 1, 2
