WITH classed AS (
    SELECT requested_at::DATE AS request_day,
           CASE
               WHEN user_id IS NULL OR item_id IS NULL THEN 'invalid'
               WHEN u IS NULL AND v IS NULL THEN 'both'
               WHEN u IS NULL THEN 'user'
               WHEN v IS NULL THEN 'item'
           END AS lacks
    FROM (SELECT DISTINCT * FROM score_requests)
    LEFT JOIN current_users USING (user_id) LEFT JOIN current_items USING (item_id)
)
SELECT request_day, count(*) AS n_requests,
       count(*) FILTER (lacks = 'invalid') AS n_invalid,
       count(*) FILTER (lacks IS NULL) AS n_scorable,
       count(*) FILTER (lacks = 'user') AS n_unknown_user,
       count(*) FILTER (lacks = 'item') AS n_unknown_item,
       count(*) FILTER (lacks = 'both') AS n_unknown_both,
       n_scorable / n_requests AS coverage
FROM classed GROUP BY request_day
