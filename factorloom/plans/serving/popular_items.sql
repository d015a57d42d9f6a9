WITH votes AS (
    SELECT * FROM usable_ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC
    ) = 1
),
items AS (
    SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating,
           (sum(rating) + 25 * (SELECT avg(rating) FROM votes)) / (count(*) + 25) AS score
    FROM votes GROUP BY item_id
)
SELECT row_number() OVER (ORDER BY score DESC, item_id)::INT AS position, *
FROM items QUALIFY position <= 100
