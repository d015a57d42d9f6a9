WITH split AS (
    SELECT line_id, trim(raw_line, E' \t\r') AS line,
           [trim(field, E' \t\r') FOR field IN string_split(raw_line, ',')] AS fields
    FROM rating_dump
),
typed AS (
    SELECT *,
           try_cast(split_part(fields[1], '.', 1) AS BIGINT) AS user_id,
           try_cast(split_part(fields[2], '.', 1) AS BIGINT) AS item_id,
           try_cast(fields[3] AS DOUBLE) AS rating,
           try_cast(split_part(fields[4], '.', 1) AS BIGINT) AS epoch_seconds,
           CASE
               WHEN coalesce(line, '') = '' THEN 'blank'
               WHEN fields[1] = 'user_id' THEN 'header'
               WHEN len(fields) <> 4 THEN 'bad_shape'
               WHEN len([f FOR f IN fields IF regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?')]) < 4
                   THEN 'bad_number'
               WHEN user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
                   AND epoch_seconds BETWEEN 0 AND 4102444799 THEN 'ok'
               ELSE 'out_of_range'
           END AS status
    FROM split
)
SELECT line_id, status, user_id, item_id, rating, make_timestamp(epoch_seconds * 1000000) AS rated_at
FROM typed WHERE status = 'ok'
UNION ALL
SELECT line_id, status, NULL, NULL, NULL, NULL FROM typed WHERE status <> 'ok'
