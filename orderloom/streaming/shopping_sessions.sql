WITH timely AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 2 HOUR
),
marked AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time)
               + INTERVAL 30 MINUTE AS after_pause
    FROM timely
    WHERE account_id IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT account_id, min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) AS events,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_value
FROM numbered
GROUP BY account_id, visit
