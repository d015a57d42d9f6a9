WITH sizes AS (SELECT delivery_no, count(*) AS n_rows FROM rating_feed GROUP BY delivery_no)
SELECT delivery_no, low_mark, high_mark, n_rows, n_rows - count(rating_id) AS n_unusable,
       count(*) FILTER (rated_at < low_mark) AS n_late,
       count(*) FILTER (rated_at = low_mark) AS n_tied,
       count(rating_id) - n_late - n_tied AS n_accepted,
       max((epoch_us(low_mark) - epoch_us(rated_at)) // 1000000)
           FILTER (rated_at < low_mark) AS max_late_seconds
FROM delivery_marks JOIN sizes USING (delivery_no) LEFT JOIN usable_feed USING (delivery_no)
GROUP BY delivery_no, low_mark, high_mark, n_rows
