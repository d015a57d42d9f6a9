WITH appended AS (
    SELECT *, dense_rank() OVER (ORDER BY delivery_no NULLS FIRST) AS append_no FROM logged_ratings
)
SELECT model_id, date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, max(rated_at) AS last_at
FROM (SELECT DISTINCT append_no AS model_id FROM appended) JOIN appended ON append_no <= model_id
GROUP BY ALL
