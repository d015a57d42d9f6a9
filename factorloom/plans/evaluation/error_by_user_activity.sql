WITH activity AS (
    SELECT user_id, pow(2, floor(log2(count(*))))::BIGINT AS reached FROM usable_ratings GROUP BY 1
)
SELECT coalesce(reached, 0) AS activity_from, count(DISTINCT user_id) AS n_users,
       count(*) AS n_rows, count(score) AS n_scored,
       sqrt(avg(pow(rating - score, 2))) AS rmse, avg(abs(rating - score)) AS mae
FROM predicted_feed LEFT JOIN activity USING (user_id) GROUP BY 1
