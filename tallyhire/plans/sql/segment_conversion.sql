-- uses: fact_application
WITH top AS (
    SELECT clientkey FROM fact_application GROUP BY 1 ORDER BY count(*) DESC, clientkey LIMIT 1
), scarce AS (
    SELECT code FROM ref_codes WHERE list_name = 'discipline' AND name IN ('Actuarial', 'Risk & Compliance')
), seg AS (
    SELECT 'client' AS segment, COALESCE(sum(reachedinterview), 0) AS interviews, COALESCE(sum(reachedoffer), 0) AS offers
    FROM fact_application WHERE clientkey = (SELECT clientkey FROM top)
    UNION ALL
    SELECT 'relocatable_scarce', count(*), COALESCE(sum(reachedoffer), 0)
    FROM fact_application
    WHERE reachedinterview = 1 AND can_relocate AND disciplinekey IN (SELECT code FROM scarce)
)
SELECT segment, interviews, offers, CASE WHEN interviews = 0 THEN NULL ELSE offers / interviews END AS interview_to_offer
FROM seg
