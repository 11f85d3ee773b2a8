-- uses: fact_placement, stage_placements
SELECT f.n AS fact_rows, s.n AS staged_rows
FROM (SELECT count(*) AS n FROM fact_placement) f, (SELECT count(*) AS n FROM stage_placements) s
WHERE f.n <> s.n
