SELECT new_model_id, side, id, model_id AS old_model_id, features
FROM publication_rows
JOIN (
    SELECT entry_id AS publication, row_number() OVER (ORDER BY entry_id) AS new_model_id FROM models
) USING (publication)
