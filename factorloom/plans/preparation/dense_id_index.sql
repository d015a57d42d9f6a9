WITH pairs AS (
    SELECT user_id, item_id, NULL::INT AS delivery_no FROM ratings
    UNION ALL
    SELECT user_id, item_id, delivery_no FROM rating_feed
),
ids AS (
    SELECT side, id,
           CASE WHEN count(*) = count(delivery_no) THEN min(delivery_no) END AS first_delivery
    FROM (
        SELECT 'user' AS side, user_id AS id, delivery_no FROM pairs
        UNION ALL
        SELECT 'product', item_id, delivery_no FROM pairs
    )
    WHERE id IS NOT NULL GROUP BY side, id
)
SELECT side, id,
       row_number() OVER (PARTITION BY side ORDER BY first_delivery NULLS FIRST, id) - 1 AS idx,
       first_delivery
FROM ids
