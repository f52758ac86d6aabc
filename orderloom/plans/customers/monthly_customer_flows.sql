WITH month_ends AS (
    SELECT n, last_day(DATE '2024-06-01' + to_months(n)) AS month_end FROM range(13) AS numbers (n)
),
aged AS (
    SELECT n, month_end, account_id, month_end - ordered_at::DATE AS age
    FROM month_ends, accounts LEFT JOIN order_headers USING (account_id)
),
windows AS (
    SELECT n, month_end, account_id, bool_or(age BETWEEN 0 AND 89) AS lately,
           bool_or(age BETWEEN 90 AND 179) AS earlier, bool_or(age >= 180) AS long_ago
    FROM aged
    GROUP BY ALL
),
states AS (
    SELECT n, month_end, account_id,
           CASE WHEN lately AND earlier THEN 'retained'
                WHEN lately AND long_ago THEN 'reactivated'
                WHEN lately THEN 'new'
                WHEN earlier THEN 'lapsed'
                WHEN long_ago THEN 'dormant'
                ELSE 'never' END AS state
    FROM windows
)
SELECT later.month_end, sooner.state AS from_state, later.state AS to_state, count(*) AS accounts
FROM states sooner
JOIN states later ON later.account_id = sooner.account_id AND later.n = sooner.n + 1
GROUP BY ALL
