WITH delivered (feed, id, happened_at, received_at) AS (
    SELECT 'shop_events', event_id, event_time, received_at FROM shop_events
    UNION ALL SELECT 'contact_attempts', attempt_id, started_at, received_at FROM contact_attempts
    UNION ALL SELECT 'order_changes', change_id, changed_at, received_at FROM order_changes
),
arrived AS (
    SELECT *, count(*) AS times,
           ceil(date_diff('microsecond', happened_at, received_at) / 60e6)::BIGINT AS delay
    FROM delivered
    GROUP BY ALL
)
SELECT feed, date_trunc('month', received_at)::DATE AS month, count(*) AS arrivals,
       sum(times - 1)::BIGINT AS copies, count(*) FILTER (received_at < happened_at) AS early,
       count(*) FILTER (received_at > happened_at + INTERVAL 2 HOUR) AS late,
       list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS median_minutes,
       list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS p99_minutes
FROM arrived
GROUP BY feed, month
