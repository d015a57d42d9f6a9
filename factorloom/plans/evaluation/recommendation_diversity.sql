WITH raters AS (SELECT item_id, count(DISTINCT user_id) AS n_raters FROM ratings GROUP BY item_id),
directed AS (SELECT * FROM top_ten JOIN item_directions USING (item_id)),
likeness AS (
    SELECT a.user_id, avg(list_dot_product(a.v, b.v) / (a.norm * b.norm)) AS mean_similarity
    FROM directed a JOIN directed b ON a.user_id = b.user_id AND a.position < b.position
    GROUP BY a.user_id
)
SELECT user_id, count(*)::INT AS n_listed, any_value(mean_similarity) AS mean_similarity,
       avg(coalesce(n_raters, 0)) AS mean_raters
FROM top_ten LEFT JOIN raters USING (item_id) LEFT JOIN likeness USING (user_id)
GROUP BY user_id
