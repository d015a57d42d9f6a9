SELECT user_id, item_id, sqrt(count(*))::BIGINT AS n_ratings, count(*) AS n_matches,
       avg(actual.rating) AS mean_rating, score, sum(pow(actual.rating - score, 2)) AS squared_error
FROM usable_feed actual JOIN predicted_feed USING (user_id, item_id)
WHERE score IS NOT NULL GROUP BY user_id, item_id, score
