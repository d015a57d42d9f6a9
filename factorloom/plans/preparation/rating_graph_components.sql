WITH RECURSIVE links AS (
    SELECT DISTINCT side, id, IF(side = 'user', 'product', 'user') AS partner_side, partner
    FROM sided_ratings
),
reached(side, id, component) USING KEY (side, id) AS (
    SELECT side, id, min(IF(side = 'user', id, partner)) FROM links GROUP BY side, id
    UNION ALL
    SELECT l.partner_side, l.partner, min(r.component)
    FROM reached r JOIN links l USING (side, id)
    JOIN recurring.reached known ON known.side = l.partner_side AND known.id = l.partner
    WHERE r.component < known.component GROUP BY l.partner_side, l.partner
)
SELECT *, count(*) FILTER (side = 'user') OVER (PARTITION BY component) AS n_users,
       count(*) FILTER (side = 'product') OVER (PARTITION BY component) AS n_items
FROM reached
