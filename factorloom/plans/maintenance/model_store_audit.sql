WITH listed AS (
    SELECT id AS model_id, count(*) AS times, max_by(model_rank, entry_id) AS model_rank
    FROM models GROUP BY id
),
written AS (
    SELECT *, entry_id = max(entry_id) OVER (PARTITION BY side, model_id, id) AS is_last,
           len([x FOR x IN features IF isfinite(x)]) AS n_finite
    FROM all_factors
)
SELECT model_id, coalesce(times, 0) AS n_publications, model_rank,
       count(*) FILTER (is_last AND side = 'user') AS n_users,
       count(*) FILTER (is_last AND side = 'product') AS n_items,
       count(*) FILTER (NOT is_last) AS n_superseded,
       count(*) FILTER (
           is_last AND (len(features) = model_rank AND n_finite = model_rank) IS NOT TRUE
       ) AS n_unusable,
       CASE
           WHEN n_publications = 0 THEN 'orphaned'
           WHEN n_users = 0 OR n_items = 0 THEN 'incomplete'
           WHEN n_publications > 1 THEN 'reused'
           WHEN n_unusable > 0 THEN 'damaged'
           ELSE 'ok'
       END AS status
FROM listed FULL JOIN written USING (model_id) GROUP BY model_id, times, model_rank
