WITH working AS (
    SELECT * FROM reps WHERE left_on IS NULL OR left_on > '2025-06-30'
),
teams AS (
    SELECT region, list(rep_id ORDER BY rep_id) AS sellers
    FROM working
    WHERE NOT EXISTS (SELECT 1 FROM reps WHERE reps.manager_id = working.rep_id)
    GROUP BY region
),
unattended AS (
    SELECT account_id, region,
           coalesce(sum(total) FILTER (ordered_at::DATE <= '2025-06-30'), 0) AS spent
    FROM accounts ANTI JOIN working USING (rep_id) LEFT JOIN order_headers USING (account_id)
    WHERE created_on <= '2025-06-30'
    GROUP BY ALL
),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY spent DESC, account_id) - 1 AS turn
    FROM unattended
)
SELECT account_id, region, spent::DOUBLE AS booked, sellers[turn % len(sellers) + 1] AS new_rep_id
FROM queued LEFT JOIN teams USING (region)
