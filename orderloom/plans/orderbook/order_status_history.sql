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
)
SELECT order_id, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to, state
FROM starts
