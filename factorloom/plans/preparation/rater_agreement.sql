WITH votes AS (
    SELECT * FROM usable_ratings
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC
    ) = 1
),
compared AS (
    SELECT own.user_id, own.rating, sum(other.rating) / count(*) AS consensus
    FROM votes own JOIN votes other ON own.item_id = other.item_id AND own.user_id != other.user_id
    GROUP BY own.user_id, own.item_id, own.rating
)
SELECT user_id, count(*) AS n_compared, avg(rating - consensus) AS mean_offset,
       avg(abs(rating - consensus)) AS mean_deviation,
       CASE WHEN min(rating) < max(rating) AND min(consensus) < max(consensus)
            THEN corr(rating, consensus) END AS correlation
FROM compared
GROUP BY user_id
