WITH placed AS (
    SELECT order_id, account_id, rep_id, status, DATE '2025-06-30' - ordered_at::DATE AS age_days,
           count(line_no) AS lines, greatest(max(shipped_on - ordered_at::DATE), 0) AS lead_time,
           count(line_no) FILTER (shipped_on IS NULL OR shipped_on > '2025-06-30') AS waiting_lines,
           sum(amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)))
               FILTER (shipped_on IS NULL OR shipped_on > '2025-06-30') AS waiting_net
    FROM order_headers LEFT JOIN (SELECT DISTINCT * FROM order_lines) USING (order_id)
    WHERE ordered_at::DATE <= '2025-06-30'
    GROUP BY ALL
),
usual AS (
    SELECT list(lead_time ORDER BY lead_time)[ceil(0.9 * count(*))::BIGINT] AS usual_days
    FROM placed
    WHERE lines > 0 AND waiting_lines = 0
)
SELECT order_id, account_id, rep_id,
       CASE WHEN lines = 0 THEN 'no_lines'
            WHEN waiting_lines = 0 THEN 'not_closed'
            ELSE 'not_shipped' END AS reason,
       age_days, usual_days, waiting_lines, coalesce(waiting_net, 0)::DOUBLE AS waiting_net
FROM placed JOIN usual ON age_days > usual_days
WHERE status IN ('O', 'P')
