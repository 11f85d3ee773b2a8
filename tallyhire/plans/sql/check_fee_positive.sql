-- uses: stage_placements
SELECT placement_ref, fee_pct FROM stage_placements WHERE fee_pct <= 0
