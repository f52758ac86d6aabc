WITH lead_times AS (
    SELECT date_trunc('month', ordered_at)::DATE AS month, channel,
           CASE WHEN count(shipped_on) = count(*)
                THEN greatest(max(shipped_on) - ordered_at::DATE, 0) END AS days
    FROM order_headers JOIN order_lines USING (order_id)
    WHERE ordered_at::DATE <= '2025-06-30'
    GROUP BY order_id, ordered_at, channel
)
SELECT month, channel, count(*) AS orders, count(days) AS complete_orders,
       list(days ORDER BY days NULLS LAST)[ceil(0.5 * count(days))::BIGINT] AS median_days,
       list(days ORDER BY days NULLS LAST)[ceil(0.9 * count(days))::BIGINT] AS p90_days,
       count(*) FILTER (days <= 7) / count(*) AS within_week_share
FROM lead_times
GROUP BY month, channel
