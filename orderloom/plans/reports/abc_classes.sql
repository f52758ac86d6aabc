WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
),
ranked AS (
    SELECT product_id, row_number() OVER ranking AS rank, sum(net) AS sold,
           sum(sum(net)) OVER ranking - sum(net) AS ahead, sum(sum(net)) OVER () AS overall
    FROM sales
    WHERE order_date <= '2025-06-30' AND product_id IS NOT NULL
    GROUP BY product_id
    WINDOW ranking AS (ORDER BY sum(net) DESC, product_id)
)
SELECT product_id, rank, sold::DOUBLE AS net,
       CASE WHEN overall > 0 THEN ahead / overall END AS share_before,
       CASE WHEN overall > 0 AND 100 * ahead < 80 * overall THEN 'A'
            WHEN overall > 0 AND 100 * ahead < 95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
