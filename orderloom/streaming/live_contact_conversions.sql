WITH timely AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 2 HOUR
),
talks AS (
    SELECT * FROM contact_attempts
    WHERE outcome IN ('declined', 'callback', 'accepted')
      AND received_at BETWEEN started_at AND started_at + INTERVAL 2 HOUR
)
SELECT event_id, account_id, value::DOUBLE AS value, attempt_id, campaign_id, rep_id
FROM timely JOIN talks USING (account_id)
WHERE event_type = 'purchase'
  AND started_at < event_time AND started_at >= event_time - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY started_at DESC, attempt_id DESC) = 1
