SELECT least(greatest(floor(2 * score), 0), 10)::INT AS band, count(*) AS n_scored,
       avg(score) AS mean_score, avg(rating) AS mean_rating, avg((rating >= 4)::INT) AS liked_share
FROM predicted_feed WHERE score IS NOT NULL GROUP BY band
