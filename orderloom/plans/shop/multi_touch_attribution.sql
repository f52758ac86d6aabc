WITH events AS (
    SELECT DISTINCT * FROM shop_events
),
shares AS (
    SELECT purchase.event_time::DATE AS day, touch.source, coalesce(purchase.value, 0) AS value,
           1 / count(*) OVER (PARTITION BY purchase.event_id) AS share
    FROM events purchase
    LEFT JOIN events touch
      ON touch.account_id = purchase.account_id
     AND touch.event_type IN ('view', 'click') AND touch.source IS NOT NULL
     AND touch.event_time < purchase.event_time
     AND touch.event_time >= purchase.event_time - INTERVAL 168 HOUR
    WHERE purchase.event_type = 'purchase'
)
SELECT day, source, sum(share) AS purchases, sum(share * value) AS revenue
FROM shares
GROUP BY day, source
