WITH timely AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 2 HOUR
)
SELECT event_id, account_id, product_id, event_time, value::DOUBLE AS value
FROM timely cart
WHERE event_type = 'cart' AND account_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM timely purchase
      WHERE purchase.event_type = 'purchase'
        AND purchase.account_id = cart.account_id AND purchase.product_id = cart.product_id
        AND purchase.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOUR
  )
