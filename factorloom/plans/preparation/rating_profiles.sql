SELECT side, id, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM usable_ratings) AS share,
       count(DISTINCT partner) AS n_partners, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_pop(rating) AS stddev_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM sided_ratings GROUP BY side, id
