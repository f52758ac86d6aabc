SELECT purchase.event_id, purchase.account_id, purchase.value::DOUBLE AS value,
       touch.event_id AS touch_id, touch.event_type AS touch_type, touch.source AS touch_source,
       touch.event_time AS touch_time
FROM shop_events purchase
LEFT JOIN shop_events touch
  ON touch.account_id = purchase.account_id AND touch.event_type IN ('view', 'click')
 AND touch.event_time < purchase.event_time
 AND touch.event_time >= purchase.event_time - INTERVAL 24 HOUR
WHERE purchase.event_type = 'purchase'
QUALIFY row_number() OVER (
    PARTITION BY purchase.event_id ORDER BY touch.event_time DESC, touch.event_id DESC
) = 1
