WITH kept AS (
    SELECT * FROM predicted_feed WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC, delivery_no DESC
    ) = 1
)
SELECT better.user_id, count(*) AS n_pairs,
       count(*) FILTER (better.score > worse.score) AS n_agree,
       count(*) FILTER (better.score = worse.score) AS n_tied,
       (n_agree + n_tied / 2) / n_pairs AS accuracy
FROM kept better JOIN kept worse ON better.user_id = worse.user_id AND better.rating > worse.rating
GROUP BY better.user_id
