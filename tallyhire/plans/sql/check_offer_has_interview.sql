-- uses: fact_application
SELECT candidate_id, joborder_id FROM fact_application WHERE reachedoffer = 1 AND reachedinterview = 0
