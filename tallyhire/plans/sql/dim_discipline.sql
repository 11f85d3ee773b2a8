-- Disciplines, retired ones included, plus the Unknown member.
SELECT code AS disciplinekey, name AS discipline, valid_from, valid_to FROM ref_codes WHERE list_name = 'discipline'
UNION ALL SELECT -1, 'Unknown', NULL, NULL
