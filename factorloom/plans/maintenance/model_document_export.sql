SELECT 'models' AS collection, id, id AS model_id, model_rank, created, NULL::DOUBLE[] AS features
FROM versions WHERE age = 1
UNION ALL
SELECT side || 'Factors', id, model_id, NULL, NULL, features FROM live_vectors WHERE age = 1
