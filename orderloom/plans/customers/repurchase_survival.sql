WITH buyers AS (
    SELECT account_id, list_sort(list(DISTINCT ordered_at::DATE)) AS dates
    FROM order_headers
    WHERE account_id IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
    GROUP BY account_id
),
waits AS (
    SELECT segment, len(dates) > 1 AS repeated,
           coalesce(dates[2], DATE '2025-06-30') - dates[1] AS days
    FROM buyers LEFT JOIN accounts USING (account_id)
),
steps AS (
    SELECT step.segment, step.days, count(*) AS at_risk,
           count(*) FILTER (waits.repeated AND waits.days = step.days) AS repeats
    FROM (SELECT DISTINCT segment, days FROM waits WHERE repeated) step
    JOIN waits ON waits.segment IS NOT DISTINCT FROM step.segment AND waits.days >= step.days
    GROUP BY ALL
)
SELECT *, product(1 - repeats / at_risk) OVER (PARTITION BY segment ORDER BY days) AS survival
FROM steps
