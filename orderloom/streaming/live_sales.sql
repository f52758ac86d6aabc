WITH timely AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 2 HOUR
)
SELECT date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, coalesce(sum(value), 0)::DOUBLE AS revenue
FROM timely
WHERE event_type = 'purchase'
GROUP BY window_start
