-- Terms shared by the SQL definitions of the jobs.
WITH usable_ratings AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
),
usable_feed AS (
    SELECT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
),
usable_history AS (
    SELECT *, NULL::INTEGER AS delivery_no FROM usable_ratings UNION ALL SELECT * FROM usable_feed
),
sided_ratings AS (
    SELECT 'user' AS side, user_id AS id, item_id AS partner, rating, rated_at FROM usable_ratings
    UNION ALL
    SELECT 'product', item_id, user_id, rating, rated_at FROM usable_ratings
),
delivery_marks AS (
    SELECT d.delivery_no,
           max(h.rated_at) FILTER (h.delivery_no IS DISTINCT FROM d.delivery_no) AS low_mark,
           max(h.rated_at) AS high_mark
    FROM (SELECT DISTINCT delivery_no FROM rating_feed) d
    LEFT JOIN usable_history h ON h.delivery_no IS NULL OR h.delivery_no <= d.delivery_no
    GROUP BY d.delivery_no
),
logged_ratings AS (
    SELECT h.* FROM usable_history h LEFT JOIN delivery_marks m USING (delivery_no)
    WHERE m.low_mark IS NULL OR h.rated_at > m.low_mark
),
all_factors AS (
    SELECT 'user' AS side, * FROM user_factors UNION ALL SELECT 'product', * FROM product_factors
),
-- The last-written row of each version; age 1 is the current one.
versions AS (
    SELECT *, row_number() OVER (ORDER BY entry_id DESC) AS age
    FROM (SELECT * FROM models QUALIFY entry_id = max(entry_id) OVER (PARTITION BY id))
),
live_vectors AS (
    SELECT f.* REPLACE ([x FOR x IN features IF isfinite(x)] AS features), v.age
    FROM (
        SELECT * FROM all_factors
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY side, model_id, id)
    ) f
    JOIN versions v ON v.id = f.model_id
    WHERE len(f.features) = model_rank AND len([x FOR x IN f.features IF isfinite(x)]) = model_rank
),
user_vectors AS (
    SELECT id AS user_id, features AS u, model_id, age FROM live_vectors WHERE side = 'user'
),
item_vectors AS (
    SELECT id AS item_id, features AS v, model_id, age FROM live_vectors WHERE side = 'product'
),
current_users AS (SELECT user_id, u FROM user_vectors WHERE age = 1),
current_items AS (SELECT item_id, v FROM item_vectors WHERE age = 1),
item_directions AS (
    SELECT item_id, v, sqrt(list_dot_product(v, v)) AS norm
    FROM (
        SELECT item_id, [x / pow(2, floor(log2(largest))) FOR x IN v] AS v
        FROM (SELECT *, list_max([abs(x) FOR x IN v]) AS largest FROM current_items)
        WHERE largest > 0
    )
),
-- The last-written row of each id within the publication that wrote it.
publication_rows AS (
    SELECT f.*, m.entry_id AS publication, m.model_rank
    FROM all_factors f ASOF JOIN models m ON f.model_id = m.id AND f.entry_id > m.entry_id
    QUALIFY f.entry_id = max(f.entry_id) OVER (PARTITION BY m.entry_id, f.side, f.id)
),
predicted_feed AS (
    SELECT f.*, list_dot_product(u, v) AS score
    FROM usable_feed f
    LEFT JOIN current_users USING (user_id) LEFT JOIN current_items USING (item_id)
),
unrated_scores AS (
    SELECT user_id, item_id, list_dot_product(u, v) AS score
    FROM (SELECT * FROM current_users, current_items) ANTI JOIN ratings USING (user_id, item_id)
),
top_ten AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS position,
           item_id, score
    FROM unrated_scores QUALIFY position <= 10
)
