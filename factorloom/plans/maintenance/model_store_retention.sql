SELECT model_id, side, id, entry_id, features FROM live_vectors
WHERE age IN (
    SELECT age FROM live_vectors GROUP BY age HAVING count(DISTINCT side) = 2 ORDER BY age LIMIT 2
)
