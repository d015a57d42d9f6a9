WITH final AS (
    SELECT * FROM usable_history
    QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY delivery_no DESC NULLS LAST) = 1
),
compared AS (
    SELECT f.rating_id, f.user_id, f.item_id, count(l.rating_id) AS n_logged,
           count(*) FILTER (
               l.user_id = f.user_id AND l.item_id = f.item_id
               AND l.rating = f.rating AND l.rated_at = f.rated_at
           ) AS n_equal
    FROM final f LEFT JOIN logged_ratings l ON l.rating_id = f.rating_id
    GROUP BY ALL
)
SELECT * EXCLUDE (n_equal),
       CASE
           WHEN n_logged = 0 THEN 'missing'
           WHEN n_equal = 0 THEN 'stale'
           WHEN n_logged > 1 THEN 'counted_twice'
       END AS finding
FROM compared WHERE finding IS NOT NULL
