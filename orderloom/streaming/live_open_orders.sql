WITH in_force AS (
    SELECT * FROM (SELECT * FROM order_changes UNION ALL BY NAME SELECT * FROM order_headers)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT rep_id, count(*) AS open_orders, coalesce(sum(total), 0)::DOUBLE AS booked
FROM in_force
WHERE status IN ('O', 'P') AND op IS DISTINCT FROM 'D'
GROUP BY rep_id
