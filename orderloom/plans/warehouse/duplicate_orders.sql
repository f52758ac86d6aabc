SELECT order_id, lag(order_id) OVER alike AS previous_order_id, account_id, total::DOUBLE AS total,
       date_diff('microsecond', lag(ordered_at) OVER alike, ordered_at) / 1e6 AS gap_seconds
FROM order_headers
WHERE account_id IS NOT NULL AND total IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, total ORDER BY ordered_at, order_id)
QUALIFY gap_seconds <= 600
