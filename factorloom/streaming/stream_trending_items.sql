WITH spread AS (
    SELECT (rated_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start, item_id, rating
    FROM (SELECT DISTINCT * EXCLUDE (delivery_no) FROM usable_feed)
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id)::INT AS position,
       item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM spread GROUP BY window_start, item_id QUALIFY position <= 10
