WITH buyers AS (
    SELECT account_id, DATE '2025-06-30' - max(ordered_at)::DATE AS recency_days,
           count(*) AS orders, coalesce(sum(total), 0) AS spent
    FROM order_headers
    WHERE account_id IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
    GROUP BY account_id
)
SELECT account_id, recency_days, orders, spent::DOUBLE AS booked,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS m_score
FROM buyers
