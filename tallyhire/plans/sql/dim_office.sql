-- Offices keyed 1..n by name, plus the Unknown member.
SELECT CAST(row_number() OVER (ORDER BY office_name) AS INTEGER) AS officekey, office_name, city, country_code,
       country_name, region, region_sort_order, currency_code
FROM ref_offices
UNION ALL SELECT -1, 'Unknown', 'Unknown', NULL, 'Unknown', 'Unknown', 99, NULL
