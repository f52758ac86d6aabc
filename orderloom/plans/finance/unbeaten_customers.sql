WITH sales AS (
    SELECT account_id, product_id, quantity, ordered_at::DATE AS day,
           amount::DECIMAL(30, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN order_headers USING (order_id)
    WHERE day BETWEEN '2024-07-01' AND '2025-06-30'
      AND account_id IS NOT NULL
      AND return_flag IS DISTINCT FROM 'R'
), totals AS (
    SELECT account_id,
           coalesce(sum(net - quantity * unit_cost), 0) AS margin,
           (sum(if(year(day) = 2024, net, 0)) * 10000)::HUGEINT AS earlier,
           (sum(if(year(day) = 2025, net, 0)) * 10000)::HUGEINT AS later,
           DATE '2025-06-30' - max(day) AS recency_days
    FROM sales s
    ASOF LEFT JOIN product_costs c ON s.product_id = c.product_id AND s.day >= c.valid_from
    GROUP BY account_id
), candidates AS (
    SELECT account_id, margin, recency_days,
           sign(later - earlier) * ((abs(later - earlier) * 20000 + earlier) // (2 * earlier))
               AS growth
    FROM totals
    WHERE earlier > 0
)
SELECT account_id, margin::DOUBLE AS margin, growth / 10000 AS growth, recency_days
FROM candidates own
WHERE NOT EXISTS (
    SELECT 1
    FROM candidates rival
    WHERE rival.margin >= own.margin
      AND rival.growth >= own.growth
      AND rival.recency_days <= own.recency_days
      AND (rival.margin > own.margin
           OR rival.growth > own.growth
           OR rival.recency_days < own.recency_days)
)
