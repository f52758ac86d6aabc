WITH viewed AS (
    SELECT account_id, min(event_time) AS started
    FROM shop_events
    WHERE event_type = 'view' AND account_id IS NOT NULL
    GROUP BY account_id
),
clicked AS (
    SELECT account_id, started, min(event_time) AS clicked_at
    FROM viewed JOIN shop_events USING (account_id)
    WHERE event_type = 'click' AND event_time > started AND event_time <= started + INTERVAL 24 HOUR
    GROUP BY ALL
),
bought AS (
    SELECT DISTINCT account_id
    FROM clicked JOIN shop_events USING (account_id)
    WHERE event_type = 'purchase'
      AND event_time > clicked_at AND event_time <= started + INTERVAL 24 HOUR
),
funnel (step, event_type, accounts) AS (
    SELECT 1::BIGINT, 'view', count(*) FROM viewed
    UNION ALL SELECT 2, 'click', count(*) FROM clicked
    UNION ALL SELECT 3, 'purchase', count(*) FROM bought
)
SELECT *, accounts / nullif((SELECT count(*) FROM viewed), 0) AS share FROM funnel
