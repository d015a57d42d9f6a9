SELECT item_id, count(*) AS n_scored, avg(score - rating) AS mean_error,
       sqrt(avg(pow(score - rating, 2))) AS rmse,
       sum(pow(score - rating, 2)) / nullif(sum(sum(pow(score - rating, 2))) OVER (), 0) AS error_share
FROM predicted_feed WHERE score IS NOT NULL GROUP BY item_id
