WITH compared AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM item_directions a JOIN item_directions b ON a.item_id <> b.item_id
)
SELECT item_id,
       row_number() OVER (
           PARTITION BY item_id ORDER BY similarity DESC, similar_item_id
       )::INT AS position,
       similar_item_id, similarity
FROM compared QUALIFY position <= 10
