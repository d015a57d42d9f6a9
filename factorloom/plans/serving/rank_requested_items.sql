SELECT user_id, requested_at, item_id, list_dot_product(u, v) AS score,
       row_number() OVER (
           PARTITION BY user_id, requested_at ORDER BY score DESC NULLS LAST, item_id
       )::INT AS position
FROM (SELECT DISTINCT user_id, requested_at, item_id FROM score_requests WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN current_users USING (user_id) LEFT JOIN current_items USING (item_id)
