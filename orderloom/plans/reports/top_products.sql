WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY sum(net) DESC, product_id) AS rank,
       product_id, product_name, sum(net)::DOUBLE AS net
FROM sales LEFT JOIN accounts USING (account_id) LEFT JOIN products USING (product_id)
WHERE order_date BETWEEN '2025-04-02' AND '2025-06-30' AND product_id IS NOT NULL
GROUP BY region, product_id, product_name
QUALIFY rank <= 5
