WITH winners AS (
    SELECT * EXCLUDE (delivery_no) FROM rating_feed
    QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY delivery_no DESC) = 1
)
SELECT w.*,
       CASE
           WHEN r.rating_id IS NULL THEN 'inserted'
           WHEN w IS DISTINCT FROM r THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM winners w LEFT JOIN ratings r ON r.rating_id = w.rating_id
UNION ALL
SELECT *, 'unchanged' FROM ratings ANTI JOIN winners USING (rating_id)
