WITH versions AS (
    SELECT *
    FROM (
        SELECT order_id, TIMESTAMP '2025-08-01' AS entered_at, NULL AS change_id, status, rep_id
        FROM order_headers
        UNION ALL
        SELECT order_id, changed_at, change_id, if(op = 'D', NULL, status), rep_id
        FROM order_changes
        WHERE changed_at >= '2025-08-01'
    )
    QUALIFY row_number() OVER (
        PARTITION BY order_id, entered_at ORDER BY change_id DESC NULLS LAST
    ) = 1
), firsts AS (
    SELECT *
    FROM versions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY entered_at)
)
SELECT order_id, entered_at, status, rep_id,
       entered_at + INTERVAL 168 HOURS AS due_at,
       lead(entered_at) OVER (PARTITION BY order_id ORDER BY entered_at) AS left_at
FROM firsts
QUALIFY status IN ('O', 'P') AND due_at < '2025-11-01' AND (left_at IS NULL OR left_at > due_at)
