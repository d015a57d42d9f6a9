SELECT user_id, item_id, rating_id, rating, rated_at, delivery_no FROM usable_history
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC, delivery_no DESC NULLS LAST
) = 1
