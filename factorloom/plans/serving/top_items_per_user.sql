SELECT user_id, position, item_id, score FROM top_ten
