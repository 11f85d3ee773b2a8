-- uses: fact_placement
WITH names AS (SELECT company_id AS k, name FROM crm_companies UNION ALL SELECT -1, 'Unknown'),
people AS (SELECT user_id AS k, first_name || ' ' || last_name AS n FROM crm_users UNION ALL SELECT -1, 'Unknown')
SELECT p.placement_ref, c.name AS client_name, u.n AS consultant_name,
       CASE WHEN p.placeddatekey > 0 THEN strptime(CAST(p.placeddatekey AS VARCHAR), '%Y%m%d')::DATE END AS placed_date,
       p.bookedfeegbp, p.isfalloff, p.weeksworked
FROM fact_placement p LEFT JOIN names c ON c.k = p.clientkey LEFT JOIN people u ON u.k = p.consultantkey
