WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
)
SELECT order_date, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units, sum(net)::DOUBLE AS net
FROM sales LEFT JOIN products USING (product_id)
GROUP BY order_date, category
