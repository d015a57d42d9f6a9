WITH RECURSIVE pruned(step, user_id, item_id, user_degree, item_degree) AS (
    SELECT 0, user_id, item_id,
           count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)
    FROM (SELECT DISTINCT user_id, item_id FROM usable_ratings)
    UNION ALL
    SELECT step + 1, user_id, item_id,
           count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)
    FROM (SELECT *, min(least(user_degree, item_degree)) OVER () AS weakest FROM pruned)
    WHERE weakest < 5 AND least(user_degree, item_degree) >= 5
)
SELECT * EXCLUDE (step) FROM pruned
QUALIFY min(least(user_degree, item_degree)) OVER (PARTITION BY step) >= 5
