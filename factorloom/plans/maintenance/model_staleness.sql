WITH counts AS (
    SELECT side, id, count(*) AS n,
           count(*) FILTER (rated_at <= (SELECT created FROM versions WHERE age = 1)) AS seen
    FROM sided_ratings GROUP BY side, id
)
SELECT side, id, coalesce(seen, 0) AS n_before, coalesce(n - seen, 0) AS n_after,
       CASE
           WHEN n IS NULL THEN 'orphan'
           WHEN features IS NULL AND n_before > 0 THEN 'missing'
           WHEN features IS NULL THEN 'new'
           WHEN n_after > 0 THEN 'outdated'
       END AS state
FROM counts FULL JOIN (SELECT * FROM live_vectors WHERE age = 1) USING (side, id)
WHERE state IS NOT NULL
