SELECT user_id, asked.item_id, count(*) OVER (PARTITION BY user_id, asked.item_id) AS n_liked,
       liked.item_id AS because_item_id, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
FROM (SELECT DISTINCT user_id, item_id FROM score_requests) asked
JOIN (SELECT DISTINCT user_id, item_id FROM usable_ratings WHERE rating >= 4) liked USING (user_id)
JOIN item_directions a ON a.item_id = asked.item_id
JOIN item_directions b ON b.item_id = liked.item_id
WHERE asked.item_id <> liked.item_id
QUALIFY row_number() OVER (
    PARTITION BY user_id, asked.item_id ORDER BY similarity DESC, liked.item_id
) = 1
