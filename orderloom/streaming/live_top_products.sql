WITH timely AS (
    SELECT DISTINCT * FROM shop_events
    WHERE received_at BETWEEN event_time AND event_time + INTERVAL 2 HOUR
)
SELECT event_time::DATE AS day,
       row_number() OVER (PARTITION BY day ORDER BY coalesce(sum(value), 0) DESC, product_id)
           AS rank,
       product_id, product_name, count(*) AS purchases, coalesce(sum(value), 0)::DOUBLE AS revenue
FROM timely LEFT JOIN products USING (product_id)
WHERE event_type = 'purchase' AND product_id IS NOT NULL
GROUP BY day, product_id, product_name
QUALIFY rank <= 10
