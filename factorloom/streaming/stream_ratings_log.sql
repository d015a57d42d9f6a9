SELECT rating_id, user_id, item_id, rating, rated_at, delivery_no FROM logged_ratings
