WITH lines AS (
    SELECT DISTINCT * FROM order_lines
),
mismatches AS (
    SELECT order_id
    FROM order_headers JOIN lines USING (order_id)
    GROUP BY order_id, total
    HAVING abs(total - sum(
        amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) * (1 + coalesce(tax, 0))
    )) > 0.01
)
SELECT 'surplus_line_rows' AS rule, count(*) - count(DISTINCT (order_id, line_no)) AS violations
FROM order_lines
UNION ALL
SELECT 'line_without_order', count(*) FROM lines ANTI JOIN order_headers USING (order_id)
UNION ALL
SELECT 'unknown_product', count(product_id) FROM lines ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'unknown_account', count(account_id) FROM order_headers ANTI JOIN accounts USING (account_id)
UNION ALL
SELECT 'unknown_rep', count(rep_id) FROM order_headers ANTI JOIN reps USING (rep_id)
UNION ALL
SELECT 'order_without_lines', count(*) FROM order_headers ANTI JOIN lines USING (order_id)
UNION ALL
SELECT 'shipped_before_order', count(*) FROM lines JOIN order_headers USING (order_id)
WHERE shipped_on < ordered_at::DATE
UNION ALL
SELECT 'total_mismatch', count(*) FROM mismatches
