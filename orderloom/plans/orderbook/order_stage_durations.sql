WITH versions AS (
    SELECT order_id, TIMESTAMP '2025-08-01' AS valid_from, NULL AS change_id,
           coalesce(status, 'unknown') AS state
    FROM order_headers
    UNION ALL
    SELECT order_id, changed_at, change_id,
           CASE WHEN op = 'D' THEN 'deleted' ELSE coalesce(status, 'unknown') END
    FROM order_changes
    WHERE changed_at >= '2025-08-01'
),
counted AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id, valid_from ORDER BY change_id DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY valid_from)
),
stays AS (
    SELECT state, lead(state) OVER in_turn AS next_state,
           ceil(date_diff('microsecond', valid_from, lead(valid_from) OVER in_turn)
               / 3600e6)::BIGINT AS hours
    FROM starts
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY valid_from)
    QUALIFY next_state IS NOT NULL AND valid_from > '2025-08-01'
)
SELECT state, next_state, count(*) AS moves,
       list(hours ORDER BY hours)[ceil(0.5 * count(*))::BIGINT] AS median_hours,
       list(hours ORDER BY hours)[ceil(0.9 * count(*))::BIGINT] AS p90_hours
FROM stays
GROUP BY state, next_state
