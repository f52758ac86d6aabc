WITH sales AS (
    SELECT *, o_orderdate::DATE AS order_date,
           coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(22, 2)), 0)
               * (1 - coalesce(try_cast(l_discount::VARCHAR AS DECIMAL(22, 2)), 0)) AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderdate::DATE <= '2001-06-30'
),
days AS (
    SELECT unnest(generate_series(
        min(o_orderdate)::DATE, DATE '2001-06-30', INTERVAL 1 DAY
    ))::DATE AS day
    FROM orders
),
daily AS (
    SELECT day, coalesce(sum(net), 0) AS sold
    FROM days LEFT JOIN sales ON order_date = day
    GROUP BY day
)
SELECT day, sold::DOUBLE AS net,
       (sum(sold) OVER (PARTITION BY year(day), month(day) ORDER BY day))::DOUBLE AS month_to_date,
       (sum(sold) OVER (PARTITION BY year(day) ORDER BY day))::DOUBLE AS year_to_date,
       avg(sold) OVER (ORDER BY day ROWS 6 PRECEDING) AS mean_7d
FROM daily
