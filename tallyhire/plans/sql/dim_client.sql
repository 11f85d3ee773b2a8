-- Clients plus the Unknown member.
SELECT company_id AS clientkey, name AS client_name, city AS client_city, country AS client_country,
       industry AS client_industry, sub_sector AS client_sub_sector, CAST(date_created AS DATE) AS client_since_date
FROM crm_companies
UNION ALL SELECT -1, 'Unknown', 'Unknown', NULL, 'Unknown', 'Unknown', NULL
