-- uses: fact_application
SELECT candidate_id, joborder_id FROM fact_application WHERE isplaced = 1 AND reachedoffer = 0
