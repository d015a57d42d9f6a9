WITH errors AS (
    SELECT model_id, pow(rating - list_dot_product(u, v), 2) AS squared,
           count(*) OVER (PARTITION BY model_id, user_id, item_id) AS weight
    FROM usable_feed JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id, model_id)
),
measured AS (
    SELECT versions.id AS model_id, count(squared) AS n_scored,
           sqrt(sum(weight * squared) / sum(weight)) AS rmse, sqrt(avg(squared)) AS row_rmse
    FROM versions LEFT JOIN errors ON errors.model_id = versions.id GROUP BY versions.id
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, model_id) = 1 AS best
FROM measured
