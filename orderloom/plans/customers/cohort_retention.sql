WITH placed AS (
    SELECT account_id, ordered_at,
           date_trunc('month', min(ordered_at) OVER (PARTITION BY account_id))::DATE AS cohort
    FROM order_headers
    WHERE account_id IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
),
sizes AS (
    SELECT cohort, count(DISTINCT account_id) AS cohort_size FROM placed GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, ordered_at) AS months_since,
       count(DISTINCT account_id) AS buyers, cohort_size, buyers / cohort_size AS retention
FROM placed JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
