WITH kept AS (
    SELECT * FROM usable_ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC
    ) = 1
)
SELECT *,
       CASE
           WHEN count(*) OVER (PARTITION BY user_id) < 3 THEN 'training'
           WHEN row_number() OVER newest_first = 1 THEN 'test'
           WHEN row_number() OVER newest_first = 2 THEN 'validation'
           ELSE 'training'
       END AS split
FROM kept
WINDOW newest_first AS (PARTITION BY user_id ORDER BY rated_at DESC, rating_id DESC)
