WITH items AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines JOIN order_headers USING (order_id)
    WHERE ordered_at::DATE <= '2025-06-30'
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding,
           count(DISTINCT order_id) OVER () AS baskets
    FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / a.baskets AS support, count(*) / a.holding AS confidence_ab,
       count(*) / b.holding AS confidence_ba, count(*) * a.baskets / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.baskets
HAVING count(*) >= 5
