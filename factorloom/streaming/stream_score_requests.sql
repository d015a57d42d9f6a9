SELECT request_id, user_id, item_id,
       CASE
           WHEN user_id IS NULL OR item_id IS NULL THEN 'invalid'
           WHEN u IS NULL THEN 'unknown_user'
           WHEN v IS NULL THEN 'unknown_item'
           ELSE 'scored'
       END AS status,
       list_dot_product(u, v) AS score
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN current_users USING (user_id) LEFT JOIN current_items USING (item_id)
