SELECT user_id, item_id, rating_id, rating, rated_at,
       count(*) OVER (PARTITION BY user_id, item_id) AS n_ratings,
       lead(rating) OVER newest_first AS previous_rating
FROM usable_ratings
WINDOW newest_first AS (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC)
QUALIFY row_number() OVER newest_first = 1
