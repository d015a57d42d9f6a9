WITH both_sources AS (
    SELECT 'ratings' AS source, * FROM ratings
    UNION ALL
    SELECT 'rating_feed', * EXCLUDE (delivery_no) FROM rating_feed
),
counts AS (
    SELECT source, count(rating_id) AS total,
           total - count(user_id) AS null_user,
           total - count(item_id) AS null_item,
           total - count(rating) AS null_rating,
           total - count(rated_at) AS null_time,
           count(*) FILTER (NOT isfinite(rating)) AS non_finite,
           count(*) FILTER (isfinite(rating) AND rating NOT BETWEEN 0.5 AND 5) AS off_scale,
           count(*) FILTER (
               least(user_id, item_id) < -2147483648 OR greatest(user_id, item_id) > 2147483647
           ) AS wide_id,
           total - count(DISTINCT rating_id) AS repeated_id,
           count(*) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL)
               - count(DISTINCT (user_id, item_id))
                   FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS repeated_pair
    FROM (VALUES ('ratings'), ('rating_feed')) sources(source)
    LEFT JOIN both_sources USING (source)
    GROUP BY source
)
SELECT source, problem, n_rows, n_rows / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, total)) INTO NAME problem VALUE n_rows)
