WITH sales AS (
    SELECT *, o_orderdate::DATE AS order_date,
           coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(22, 2)), 0)
               * (1 - coalesce(try_cast(l_discount::VARCHAR AS DECIMAL(22, 2)), 0)) AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderdate::DATE <= '2001-06-30'
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(o_orderdate)), TIMESTAMP '2001-06-30', INTERVAL 1 MONTH
    ))::DATE AS month
    FROM orders
),
monthly AS (
    SELECT month, coalesce(sum(net), 0) AS net
    FROM months LEFT JOIN sales ON date_trunc('month', order_date) = month
    GROUP BY month
)
SELECT this.month, this.net::DOUBLE AS net,
       (this.net - last_month.net) / nullif(last_month.net, 0) AS month_growth,
       (this.net - last_year.net) / nullif(last_year.net, 0) AS year_growth
FROM monthly this
LEFT JOIN monthly last_month ON last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year ON last_year.month = this.month - INTERVAL 12 MONTH
