-- Each user's top manager (last existing user up the chain) and depth; loops give nulls.
WITH RECURSIVE walk(start_id, cur, depth, path, done, looped) AS (
    SELECT user_id, user_id, 0, [user_id], FALSE, FALSE FROM crm_users
    UNION ALL
    SELECT w.start_id,
           CASE WHEN m.user_id IS NOT NULL AND NOT list_contains(w.path, m.user_id) THEN m.user_id ELSE w.cur END,
           CASE WHEN m.user_id IS NOT NULL AND NOT list_contains(w.path, m.user_id) THEN w.depth + 1 ELSE w.depth END,
           list_append(w.path, COALESCE(m.user_id, -1)),
           m.user_id IS NULL OR list_contains(w.path, m.user_id),
           m.user_id IS NOT NULL AND list_contains(w.path, m.user_id)
    FROM walk w
    JOIN crm_users u ON u.user_id = w.cur
    LEFT JOIN crm_users m ON m.user_id = u.manager_user_id
    WHERE NOT w.done
)
SELECT start_id AS user_id, CASE WHEN looped THEN NULL ELSE cur END AS top_manager_id,
       CAST(CASE WHEN looped THEN NULL ELSE depth END AS INTEGER) AS depth
FROM walk WHERE done
