WITH relevant AS (
    SELECT DISTINCT user_id, item_id
    FROM rating_feed SEMI JOIN current_users USING (user_id) ANTI JOIN ratings USING (user_id, item_id)
    WHERE item_id IS NOT NULL AND isfinite(rating) AND rating >= 4
),
judged AS (
    SELECT user_id, count(*) AS n_relevant, count(position)::INT AS n_hits,
           coalesce(sum(1 / log2(position + 1)), 0) AS gain
    FROM relevant LEFT JOIN top_ten USING (user_id, item_id) GROUP BY user_id
)
SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
       n_hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(place + 2) FOR place IN range(least(10, n_relevant))]) AS ndcg_at_10
FROM judged
