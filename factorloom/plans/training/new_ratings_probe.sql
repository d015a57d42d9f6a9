WITH compared AS (
    SELECT rated_at, coalesce((SELECT max(rated_at) FROM ratings), '-infinity') AS bar
    FROM rating_feed
)
SELECT (SELECT max(rated_at) FROM ratings) AS mark, max(rated_at) AS latest,
       count(*) FILTER (rated_at > bar) > 0 AS retrain_due,
       count(*) FILTER (rated_at > bar) AS n_newer,
       count(*) FILTER (rated_at = bar) AS n_tied,
       count(*) FILTER (rated_at < bar) AS n_older,
       count(*) FILTER (rated_at IS NULL) AS n_undated
FROM compared
