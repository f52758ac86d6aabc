WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
)
SELECT date_trunc('month', order_date)::DATE AS month, region, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sum(net)::DOUBLE AS net
FROM sales LEFT JOIN accounts USING (account_id)
WHERE order_date <= '2025-06-30' AND (order_date >= '2025-05-01' OR posted_on <= '2025-05-10')
GROUP BY month, region
