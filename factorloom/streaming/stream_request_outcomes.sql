SELECT request_id, r.user_id, r.item_id, rating_id, rating,
       (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM (SELECT * FROM score_requests WHERE COLUMNS(*) IS NOT NULL) r
LEFT JOIN usable_feed f
    ON f.user_id = r.user_id AND f.item_id = r.item_id
    AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, rating_id, delivery_no) = 1
