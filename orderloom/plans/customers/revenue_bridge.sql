WITH buyers AS (
    SELECT account_id,
           sum(coalesce(total, 0)) FILTER (ordered_at::DATE BETWEEN '2025-01-02' AND '2025-04-01')
               AS earlier,
           sum(coalesce(total, 0)) FILTER (ordered_at::DATE BETWEEN '2025-04-02' AND '2025-06-30')
               AS lately,
           min(ordered_at)::DATE < '2025-01-02' AS known_before
    FROM order_headers
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT region,
       CASE WHEN lately IS NULL THEN 'lost'
            WHEN earlier IS NULL THEN if(known_before, 'reactivated', 'new')
            WHEN lately > earlier THEN 'grown'
            WHEN lately < earlier THEN 'shrunk'
            ELSE 'flat' END AS movement,
       count(*) AS accounts, coalesce(sum(earlier), 0)::DOUBLE AS prior_booked,
       coalesce(sum(lately), 0)::DOUBLE AS current_booked,
       sum(coalesce(lately, 0) - coalesce(earlier, 0))::DOUBLE AS change
FROM buyers LEFT JOIN accounts USING (account_id)
WHERE earlier IS NOT NULL OR lately IS NOT NULL
GROUP BY region, movement
