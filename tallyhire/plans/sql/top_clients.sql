-- uses: fact_fee_transaction, fact_placement
WITH inc AS (SELECT clientkey, sum(netamountgbp) AS income FROM fact_fee_transaction GROUP BY 1),
plc AS (SELECT clientkey, count(*) AS placements FROM fact_placement GROUP BY 1),
names AS (SELECT company_id AS k, name FROM crm_companies UNION ALL SELECT -1, 'Unknown'),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY i.income DESC, i.clientkey) AS INTEGER) AS rank, i.clientkey,
           n.name AS client_name, i.income, p.placements
    FROM inc i LEFT JOIN plc p ON p.clientkey = i.clientkey LEFT JOIN names n ON n.k = i.clientkey
    WHERE i.income IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
