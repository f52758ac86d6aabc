WITH winners AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, account_id, rep_id, channel, ordered_at, status, total::DOUBLE AS total,
       change_id AS last_change_id
FROM winners
WHERE op <> 'D'
UNION ALL
SELECT order_id, account_id, rep_id, channel, ordered_at, status, total::DOUBLE, NULL
FROM order_headers ANTI JOIN winners USING (order_id)
