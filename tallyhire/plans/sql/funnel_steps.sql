-- uses: fact_application, fact_placement
SELECT 'CVs Sent' AS step, 1 AS step_order, (SELECT count(*) FROM fact_application) AS value
UNION ALL SELECT 'Reached Interview', 2, (SELECT sum(reachedinterview) FROM fact_application)
UNION ALL SELECT 'Reached Offer', 3, (SELECT sum(reachedoffer) FROM fact_application)
UNION ALL SELECT 'Placements', 4, (SELECT count(*) FROM fact_placement)
