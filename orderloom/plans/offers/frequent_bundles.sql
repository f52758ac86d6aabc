WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines JOIN order_headers USING (order_id)
    WHERE ordered_at::DATE <= '2025-06-30'
),
base AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(5, ceil(baskets / 2000)) AS needed
    FROM items
),
held (order_id, members, last_member) AS (
    SELECT order_id, [product_id], product_id FROM items
    UNION ALL
    SELECT order_id, list_append(members, product_id), product_id
    FROM held JOIN items USING (order_id)
    WHERE product_id > last_member
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (SELECT needed FROM base)
)
SELECT array_to_string(members, ',') AS bundle, len(members) AS size, count(*) AS orders,
       count(*) / (SELECT baskets FROM base) AS support
FROM held
WHERE len(members) > 1
GROUP BY members
