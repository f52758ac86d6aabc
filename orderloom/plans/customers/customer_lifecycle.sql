WITH aged AS (
    SELECT account_id, ordered_at::DATE AS order_date, DATE '2025-06-30' - order_date AS age
    FROM order_headers
    WHERE age >= 0
)
SELECT account_id,
       CASE WHEN bool_or(age < 90) AND bool_or(age BETWEEN 90 AND 179) THEN 'retained'
            WHEN bool_or(age < 90) AND bool_or(age >= 180) THEN 'reactivated'
            WHEN bool_or(age < 90) THEN 'new'
            WHEN bool_or(age BETWEEN 90 AND 179) THEN 'lapsed'
            WHEN bool_or(age >= 180) THEN 'dormant'
            ELSE 'never' END AS state,
       max(order_date) AS last_order_date
FROM accounts LEFT JOIN aged USING (account_id)
GROUP BY account_id
