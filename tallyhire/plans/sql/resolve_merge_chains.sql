-- Final survivor of each merged candidate and the merge links followed; loops give a null survivor.
WITH RECURSIVE walk(start_id, cur, hops, path, done, looped) AS (
    SELECT candidate_id, candidate_id, 0, [candidate_id], FALSE, FALSE FROM crm_candidates
    WHERE merged_into_id IS NOT NULL
    UNION ALL
    SELECT w.start_id,
           CASE WHEN c.merged_into_id IS NOT NULL AND NOT list_contains(w.path, c.merged_into_id) THEN c.merged_into_id ELSE w.cur END,
           CASE WHEN c.merged_into_id IS NOT NULL THEN w.hops + 1 ELSE w.hops END,
           list_append(w.path, COALESCE(c.merged_into_id, -1)),
           c.merged_into_id IS NULL OR list_contains(w.path, c.merged_into_id),
           c.merged_into_id IS NOT NULL AND list_contains(w.path, c.merged_into_id)
    FROM walk w LEFT JOIN crm_candidates c ON c.candidate_id = w.cur
    WHERE NOT w.done
)
SELECT start_id AS candidate_id, CASE WHEN looped THEN NULL ELSE cur END AS survivor_id, CAST(hops AS INTEGER) AS hops
FROM walk WHERE done
