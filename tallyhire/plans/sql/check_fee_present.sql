-- Placements with no fee percentage.
SELECT placement_ref FROM fin_placements WHERE fee_pct IS NULL
