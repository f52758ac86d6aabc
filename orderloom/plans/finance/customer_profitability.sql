WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date, return_flag IS NOT DISTINCT FROM 'R' AS returned,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS value
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
    WHERE ordered_at::DATE BETWEEN '2024-07-01' AND '2025-06-30'
),
entries AS (
    SELECT account_id, value, returned, quantity * unit_cost::DECIMAL(24, 2) AS cost
    FROM sales ASOF LEFT JOIN product_costs c
      ON sales.product_id = c.product_id AND order_date >= valid_from
    UNION ALL BY NAME
    SELECT account_id, attempt_cost
    FROM (SELECT DISTINCT * FROM contact_attempts) LEFT JOIN campaigns USING (campaign_id)
    WHERE started_at::DATE BETWEEN '2024-07-01' AND '2025-06-30'
),
sums AS (
    SELECT account_id, coalesce(sum(value), 0) AS sold,
           coalesce(sum(value) FILTER (returned), 0) AS sent_back,
           coalesce(sum(value) FILTER (NOT returned AND cost IS NULL), 0) AS uncosted,
           coalesce(sum(cost) FILTER (NOT returned), 0) AS goods,
           coalesce(sum(attempt_cost), 0) AS contacts,
           sold - sent_back - uncosted AS kept
    FROM entries
    GROUP BY account_id
)
SELECT account_id, sold::DOUBLE AS net, sent_back::DOUBLE AS returned_net,
       uncosted::DOUBLE AS uncosted_net, goods::DOUBLE AS goods_cost,
       contacts::DOUBLE AS contact_cost, (kept - goods - contacts)::DOUBLE AS profit,
       if(kept > 0, profit / kept::DOUBLE, NULL) AS margin
FROM sums
