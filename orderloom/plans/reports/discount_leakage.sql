WITH priced AS (
    SELECT rep_id, amount, amount::DECIMAL(24, 2) * coalesce(discount, 0) AS given,
           sum(given) OVER (PARTITION BY product_id) / sum(amount) OVER (PARTITION BY product_id)
               AS usual_rate
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
    WHERE ordered_at::DATE BETWEEN '2025-04-02' AND '2025-06-30'
      AND product_id IS NOT NULL AND amount > 0
)
SELECT rep_id, sum(amount)::DOUBLE AS gross, sum(given)::DOUBLE AS granted,
       sum(amount * usual_rate) AS expected, granted - expected AS excess
FROM priced
GROUP BY rep_id
