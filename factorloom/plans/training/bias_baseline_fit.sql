-- Odd steps fit the items and even steps the users.
WITH RECURSIVE centred AS (SELECT *, avg(rating) OVER () AS global_mean FROM sided_ratings),
fitted(step, side, id, n_ratings, global_mean, bias) AS (
    SELECT DISTINCT 0, side, id, 0::BIGINT, global_mean, 0::DOUBLE FROM centred WHERE side = 'user'
    UNION ALL
    SELECT f.step + 1, c.side, c.id, count(*), c.global_mean,
           sum(c.rating - c.global_mean - f.bias) / (count(*) + 25)
    FROM fitted f JOIN centred c ON c.partner = f.id AND c.side <> f.side
    WHERE f.step < 20 GROUP BY f.step, c.side, c.id, c.global_mean
)
SELECT * EXCLUDE (step) FROM fitted WHERE step >= 19
