WITH shifts AS (
    SELECT item_id, sum(IF(age = 1, 1, -1) * list_dot_product(u, v)) AS shift
    FROM (SELECT DISTINCT user_id, item_id FROM score_requests)
    JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id, age)
    WHERE age <= 2 GROUP BY user_id, item_id HAVING count(*) = 2
)
SELECT item_id, count(*) AS n_pairs, avg(shift) AS mean_shift, sqrt(avg(shift * shift)) AS rms_shift,
       max(abs(shift)) AS max_abs_shift
FROM shifts GROUP BY item_id
