WITH served AS (
    SELECT r.*, m.entry_id AS model_entry_id, m.id AS model_id
    FROM score_requests r LEFT JOIN models m ON m.created <= r.requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created DESC, entry_id DESC) = 1
),
sound AS (
    SELECT * FROM publication_rows
    WHERE len(features) = model_rank AND len([x FOR x IN features IF isfinite(x)]) = model_rank
)
SELECT request_id, model_entry_id, s.model_id, list_dot_product(u.features, v.features) AS score
FROM served s
LEFT JOIN sound u ON u.side = 'user' AND u.publication = model_entry_id AND u.id = user_id
LEFT JOIN sound v ON v.side = 'product' AND v.publication = model_entry_id AND v.id = item_id
