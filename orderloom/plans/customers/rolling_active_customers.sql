WITH days AS (
    SELECT unnest(generate_series(
        min(ordered_at)::DATE, DATE '2025-06-30', INTERVAL 1 DAY
    ))::DATE AS day
    FROM order_headers
)
SELECT day, count(DISTINCT account_id) AS active_customers
FROM days
LEFT JOIN (SELECT * FROM order_headers SEMI JOIN accounts USING (account_id))
  ON ordered_at::DATE BETWEEN day - 89 AND day
GROUP BY day
