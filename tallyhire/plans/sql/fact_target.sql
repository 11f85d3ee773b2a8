-- One row per consultant-month target, keyed to the consultant's current office.
WITH off AS (SELECT office_name, CAST(row_number() OVER (ORDER BY office_name) AS INTEGER) AS officekey FROM ref_offices)
SELECT COALESCE(u.user_id, -1) AS consultantkey, COALESCE(o.officekey, -1) AS officekey,
       CAST(replace(t.month, '-', '') || '01' AS INTEGER) AS datekey,
       CAST(t.target_nfi_gbp AS DECIMAL(18, 2)) AS targetnfigbp
FROM fin_targets t
LEFT JOIN crm_users u ON u.user_id = t.user_id
LEFT JOIN off o ON o.office_name = u.office
