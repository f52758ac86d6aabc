WITH days AS (
    SELECT DATE '2025-08-01' + n::INT AS day FROM range(92) AS numbers (n)
),
buckets (bucket, low, high) AS (
    VALUES ('0-29', 0, 29), ('30-59', 30, 59), ('60-89', 60, 89), ('90+', 90, 99999999)
),
versions AS (
    SELECT * FROM order_changes UNION ALL BY NAME SELECT * FROM order_headers
),
in_force AS (
    SELECT day AS seen_on, op, status, total, day - ordered_at::DATE AS age
    FROM days JOIN versions ON changed_at IS NULL OR changed_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT day, bucket, count(age) AS open_orders, coalesce(sum(total), 0)::DOUBLE AS booked
FROM (SELECT * FROM days, buckets)
LEFT JOIN in_force
  ON seen_on = day AND age BETWEEN low AND high AND status IN ('O', 'P') AND op IS DISTINCT FROM 'D'
GROUP BY day, bucket
