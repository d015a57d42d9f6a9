SELECT request_id, user_id, item_id, (SELECT id FROM versions WHERE age = 1) AS model_id,
       list_dot_product(u, v) AS score
FROM score_requests JOIN current_users USING (user_id) JOIN current_items USING (item_id)
