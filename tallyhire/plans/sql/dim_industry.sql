-- Client sub-sectors, retired ones included, plus the Unknown member.
SELECT code AS industrykey, name AS sub_sector, group_name AS industry, group_code AS industry_sort_order,
       valid_from, valid_to
FROM ref_codes WHERE list_name = 'industry'
UNION ALL SELECT -1, 'Unknown', 'Unknown', 99, NULL, NULL
