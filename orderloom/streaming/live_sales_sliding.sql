WITH timely AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 2 HOUR
),
placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           region, value
    FROM timely LEFT JOIN accounts USING (account_id)
    WHERE event_type = 'purchase'
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, region, count(*) AS purchases,
       coalesce(sum(value), 0)::DOUBLE AS revenue
FROM placed
GROUP BY window_start, region
