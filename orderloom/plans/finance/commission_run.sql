WITH months AS (SELECT make_date(2025, number, 1) AS month FROM range(1, 7) numbers (number)),
sales AS (
    SELECT rep_id, date_trunc('month', ordered_at)::DATE AS sold_in, posted_on,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net,
           net * (1 + coalesce(tax, 0)) AS gross
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
    WHERE ordered_at >= '2025-01-01'
),
quotas AS (
    SELECT rep_id, date_trunc('month', month)::DATE AS sold_in, sum(amount) AS quota
    FROM (SELECT DISTINCT * FROM rep_quotas)
    GROUP BY ALL
),
known AS (
    SELECT rep_id, month, sold_in,
           round(sum(net) * if(quota > 0 AND sum(gross) >= quota, 0.03, 0.02), 2) AS commission
    FROM sales
    JOIN months ON sold_in <= month AND posted_on <= last_day(month)
    LEFT JOIN quotas USING (rep_id, sold_in)
    GROUP BY rep_id, month, sold_in, quota
),
owed AS (
    SELECT rep_id, month, coalesce(sum(commission) FILTER (sold_in = month), 0) AS fresh,
           coalesce(sum(commission), 0) AS to_date,
           to_date - lag(to_date, 1, 0) OVER (PARTITION BY rep_id ORDER BY month) AS due
    FROM (SELECT rep_id, month FROM reps, months) LEFT JOIN known USING (rep_id, month)
    GROUP BY rep_id, month
)
SELECT rep_id, month, fresh::DOUBLE AS earned, (due - fresh)::DOUBLE AS adjustment,
       due::DOUBLE AS payout
FROM owed
