WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
)
SELECT order_id, line_no, order_date, account_id, segment, accounts.region, territory,
       sales.rep_id, rep_name, product_id, brand, category, quantity, net::DOUBLE AS net,
       return_flag IS NOT DISTINCT FROM 'R' AS returned
FROM sales
LEFT JOIN accounts USING (account_id)
LEFT JOIN products USING (product_id)
LEFT JOIN reps ON reps.rep_id = sales.rep_id
WHERE order_date <= '2025-06-30'
