WITH lists AS (
    SELECT age, user_id, list(item_id ORDER BY list_dot_product(u, v) DESC, item_id)[:10] AS items
    FROM user_vectors JOIN item_vectors USING (age) WHERE age <= 2 GROUP BY age, user_id
)
SELECT user_id, len(list_intersect(newer.items, older.items))::INT AS n_kept,
       len(newer.items)::INT - n_kept AS n_entered,
       older.items[1] AS old_top_item, newer.items[1] AS new_top_item
FROM lists newer JOIN lists older USING (user_id) WHERE newer.age = 1 AND older.age = 2
