-- uses: fact_application
WITH u AS (SELECT user_id AS k, team FROM crm_users UNION ALL SELECT -1, 'Unknown')
SELECT u.team, count(*) AS cvs_sent,
       sum(a.reachedinterview) / count(*) AS cv_to_interview_pct,
       CASE WHEN sum(a.reachedinterview) = 0 THEN NULL ELSE sum(a.reachedoffer) / sum(a.reachedinterview) END
           AS interview_to_offer_pct,
       CASE WHEN sum(a.reachedoffer) = 0 THEN NULL ELSE sum(a.isplaced) / sum(a.reachedoffer) END AS offer_to_placed_pct
FROM fact_application a LEFT JOIN u ON u.k = a.consultantkey
GROUP BY 1
