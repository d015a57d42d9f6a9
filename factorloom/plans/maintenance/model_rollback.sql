WITH restored AS (
    SELECT model_id FROM live_vectors WHERE age > 1
    GROUP BY model_id, age HAVING count(DISTINCT side) = 2 ORDER BY age LIMIT 1
)
SELECT (SELECT max(id) + 1 FROM (SELECT id FROM models UNION SELECT model_id FROM all_factors))
           AS model_id,
       f.model_id AS restored_model_id, len(features)::INT AS model_rank, side, id, features
FROM live_vectors f JOIN restored USING (model_id)
