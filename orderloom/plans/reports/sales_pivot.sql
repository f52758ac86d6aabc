WITH sales AS (
    SELECT *, o_orderdate::DATE AS order_date,
           coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(22, 2)), 0)
               * (1 - coalesce(try_cast(l_discount::VARCHAR AS DECIMAL(22, 2)), 0)) AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderdate::DATE <= '2001-06-30'
)
SELECT year(order_date) AS order_year,
       sum(if(c_mktsegment = 'AUTOMOBILE', net, 0))::DOUBLE AS automobile,
       sum(if(c_mktsegment = 'BUILDING', net, 0))::DOUBLE AS building,
       sum(if(c_mktsegment = 'FURNITURE', net, 0))::DOUBLE AS furniture,
       sum(if(c_mktsegment = 'HOUSEHOLD', net, 0))::DOUBLE AS household,
       sum(if(c_mktsegment = 'MACHINERY', net, 0))::DOUBLE AS machinery,
       sum(if(c_mktsegment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY'),
              0, net))::DOUBLE AS other
FROM sales LEFT JOIN customer ON c_custkey = o_custkey
GROUP BY order_year
