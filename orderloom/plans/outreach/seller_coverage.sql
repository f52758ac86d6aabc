WITH portfolio AS (
    SELECT rep_id,
           EXISTS (SELECT 1 FROM contact_attempts WHERE account_id = accounts.account_id
                   AND started_at::DATE BETWEEN '2025-04-02' AND '2025-06-30') AS tried,
           EXISTS (SELECT 1 FROM order_headers WHERE account_id = accounts.account_id
                   AND ordered_at::DATE BETWEEN '2025-04-02' AND '2025-06-30') AS bought,
           (SELECT sum(total) FROM order_headers WHERE account_id = accounts.account_id
            AND ordered_at::DATE <= '2025-06-30') AS spent
    FROM accounts
    WHERE created_on <= '2025-06-30'
)
SELECT rep_id, count(*) AS accounts, count(*) FILTER (tried) AS contacted,
       count(*) FILTER (bought) AS ordering,
       count(*) FILTER (NOT tried AND NOT bought) AS neglected,
       coalesce(sum(spent) FILTER (NOT tried AND NOT bought), 0)::DOUBLE AS neglected_booked
FROM portfolio
GROUP BY rep_id
