WITH overall AS (SELECT avg(rating) AS mu FROM usable_ratings),
damped AS (
    SELECT side, id, (sum(rating) + 25 * (SELECT mu FROM overall)) / (count(*) + 25) AS mean
    FROM sided_ratings GROUP BY side, id
)
SELECT request_id, user_id, item_id,
       CASE
           WHEN u IS NOT NULL AND v IS NOT NULL THEN 'model'
           WHEN of_item.mean IS NOT NULL THEN 'item_mean'
           WHEN of_user.mean IS NOT NULL THEN 'user_mean'
           ELSE 'global_mean'
       END AS basis,
       coalesce(list_dot_product(u, v), of_item.mean, of_user.mean, (SELECT mu FROM overall)) AS score
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN current_users USING (user_id) LEFT JOIN current_items USING (item_id)
LEFT JOIN damped of_item ON of_item.side = 'product' AND of_item.id = item_id
LEFT JOIN damped of_user ON of_user.side = 'user' AND of_user.id = user_id
