WITH elements AS (
    SELECT side, id, generate_subscripts(features, 1)::INT AS dim, unnest(features) AS weight
    FROM live_vectors WHERE age = 1
)
SELECT side, a.dim AS dim_a, b.dim AS dim_b, count(*) AS n_vectors,
       avg(a.weight * b.weight) AS mean_product, covar_pop(a.weight, b.weight) AS covariance
FROM elements a JOIN elements b USING (side, id) WHERE a.dim <= b.dim GROUP BY ALL
