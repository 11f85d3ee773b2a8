-- Status codes with funnel stage, order and type, plus the Unknown member.
SELECT code AS stagekey, name AS status_name, group_name AS funnel_stage, sort_order AS funnel_stage_order,
       kind AS stage_type
FROM ref_codes WHERE list_name = 'status'
UNION ALL SELECT -1, 'Unknown status', 'Unknown exit', 7, 'Exit'
