WITH raters AS (
    SELECT item_id, pow(2, floor(log2(count(DISTINCT user_id))))::BIGINT AS reached
    FROM ratings WHERE user_id IS NOT NULL GROUP BY item_id
),
slots AS (SELECT item_id, count(*) AS places FROM top_ten GROUP BY item_id),
grouped AS (
    SELECT coalesce(reached, 0) AS raters_from, count(*) AS n_items, count(places) AS n_recommended,
           coalesce(sum(places), 0)::BIGINT AS n_slots
    FROM current_items LEFT JOIN raters USING (item_id) LEFT JOIN slots USING (item_id) GROUP BY 1
)
SELECT *, n_slots / nullif(sum(n_slots) OVER (), 0) AS slot_share FROM grouped
