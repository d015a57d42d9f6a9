SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS position,
       user_id, score
FROM unrated_scores QUALIFY position <= 20
