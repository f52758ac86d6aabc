WITH buyers AS (
    SELECT account_id, coalesce(sum(total), 0) AS spent
    FROM order_headers
    WHERE account_id IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
    GROUP BY account_id
),
placed AS (
    SELECT spent,
           ceil(100 * row_number() OVER (ORDER BY spent DESC, account_id)
               / count(*) OVER ())::BIGINT AS top_percent
    FROM buyers
)
SELECT top_percent, count(*) AS buyers, sum(spent)::DOUBLE AS booked,
       min(spent)::DOUBLE AS lowest_booked,
       sum(sum(spent)) OVER (ORDER BY top_percent) / nullif(sum(sum(spent)) OVER (), 0)
           AS cumulative_share
FROM placed
GROUP BY top_percent
