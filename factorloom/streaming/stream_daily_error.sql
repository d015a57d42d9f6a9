SELECT rated_at::DATE AS rated_day, count(*) AS n_ratings, count(score) AS n_scored,
       avg(score - rating) AS mean_error, sqrt(avg(pow(score - rating, 2))) AS rmse
FROM (SELECT DISTINCT * EXCLUDE (delivery_no) FROM predicted_feed) GROUP BY rated_day
