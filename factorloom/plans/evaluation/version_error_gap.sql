WITH errors AS (
    SELECT user_id,
           pow(rating - list_dot_product(old_user.u, old_item.v), 2) AS old_error,
           pow(rating - list_dot_product(current_users.u, current_items.v), 2) AS new_error
    FROM usable_feed
    JOIN current_users USING (user_id)
    JOIN current_items USING (item_id)
    JOIN (SELECT * FROM user_vectors WHERE age = 2) old_user USING (user_id)
    JOIN (SELECT * FROM item_vectors WHERE age = 2) old_item USING (item_id)
),
overall AS (
    SELECT count(*) AS n_compared, sqrt(avg(old_error)) AS old_rmse,
           sqrt(avg(new_error)) AS new_rmse, avg(new_error - old_error) AS mse_gap
    FROM errors
),
without_each_user AS (
    SELECT (SELECT avg(new_error - old_error) FROM errors e WHERE e.user_id != u.user_id) AS gap
    FROM (SELECT DISTINCT user_id FROM errors) u
),
spread AS (
    SELECT count(*) AS n_users, sqrt((count(*) - 1) * var_pop(gap)) AS standard_error
    FROM without_each_user
)
SELECT n_users, overall.*, standard_error,
       CASE WHEN mse_gap < -1.96 * standard_error THEN 'better'
            WHEN mse_gap > 1.96 * standard_error THEN 'worse'
            ELSE 'unclear' END AS verdict
FROM overall, spread
