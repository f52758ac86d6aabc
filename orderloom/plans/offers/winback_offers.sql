WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
),
used AS (
    SELECT account_id, product_id, category, order_date, net
    FROM sales JOIN products USING (product_id)
    WHERE order_date <= '2025-06-30' AND category IS NOT NULL
),
active AS (
    SELECT account_id FROM order_headers
    WHERE ordered_at::DATE BETWEEN '2025-04-02' AND '2025-06-30'
),
targets AS (
    SELECT account_id, category
    FROM used ANTI JOIN active USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY account_id, category
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sum(net) DESC, category) = 1
),
selling AS (
    SELECT category, product_id, sum(net) AS sold
    FROM used
    WHERE order_date >= '2025-04-02'
    GROUP BY ALL
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY sold DESC, product_id) AS rank,
       category, product_id, sold::DOUBLE AS window_net
FROM targets JOIN selling USING (category) ANTI JOIN used USING (account_id, product_id)
QUALIFY rank <= 3
