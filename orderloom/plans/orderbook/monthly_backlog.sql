WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
),
month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(ordered_at)), TIMESTAMP '2025-06-30', INTERVAL 1 MONTH
    ))) AS month_end
    FROM order_headers
)
SELECT month_end, count(order_id) AS lines, coalesce(sum(net), 0)::DOUBLE AS net
FROM month_ends
LEFT JOIN sales ON order_date <= month_end AND (shipped_on > month_end OR shipped_on IS NULL)
GROUP BY month_end
