WITH placed AS (
    SELECT * FROM order_headers WHERE ordered_at::DATE <= '2025-06-30'
),
tastes AS (
    SELECT account_id, category AS top_category
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN placed USING (order_id) JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY account_id, category
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, category) = 1
)
SELECT account_id, count(order_id) AS orders, coalesce(sum(total), 0)::DOUBLE AS booked,
       coalesce(sum(total) FILTER (status IN ('O', 'P')), 0)::DOUBLE AS open_booked,
       max(ordered_at)::DATE AS last_order_date, top_category,
       (SELECT max(started_at) FROM contact_attempts
        WHERE contact_attempts.account_id = accounts.account_id
          AND started_at::DATE <= '2025-06-30') AS last_contact_at,
       (SELECT count(DISTINCT event_id) FROM shop_events
        WHERE shop_events.account_id = accounts.account_id
          AND event_time::DATE BETWEEN '2025-06-01' AND '2025-06-30') AS events_30d
FROM accounts LEFT JOIN placed USING (account_id) LEFT JOIN tastes USING (account_id)
GROUP BY accounts.account_id, top_category
