WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
),
sold AS (
    SELECT product_id,
           sum(if(year(order_date) = 2024, net, 0))::DOUBLE AS n0,
           sum(if(year(order_date) = 2024, quantity, 0)) AS q0,
           sum(if(year(order_date) = 2025, net, 0))::DOUBLE AS n1,
           sum(if(year(order_date) = 2025, quantity, 0)) AS q1
    FROM sales
    WHERE product_id IS NOT NULL AND quarter(order_date) = 2 AND year(order_date) IN (2024, 2025)
    GROUP BY product_id
)
SELECT category, sum(n0) AS net_before, sum(n1) AS net_after,
       sum(if(q0 > 0 AND q1 > 0, (q1 - q0) * n0 / q0, 0)) AS volume_effect,
       sum(if(q0 > 0 AND q1 > 0, n1 - q1 * n0 / q0, 0)) AS price_effect,
       sum(if(q0 > 0 AND q1 > 0, 0, n1 - n0)) AS assortment_effect
FROM sold LEFT JOIN products USING (product_id)
GROUP BY category
