WITH sales AS (
    SELECT *, o_orderdate::DATE AS order_date,
           coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(22, 2)), 0)
               * (1 - coalesce(try_cast(l_discount::VARCHAR AS DECIMAL(22, 2)), 0)) AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_orderdate::DATE <= '2001-06-30'
)
SELECT bit_count(grouping(r_name, n_name, c_mktsegment))::BIGINT AS level,
       r_name AS region, n_name AS nation, c_mktsegment AS segment, sum(net)::DOUBLE AS net,
       sum(coalesce(try_cast(l_quantity::VARCHAR AS DECIMAL(22, 2)), 0))::DOUBLE AS units
FROM sales
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
HAVING count(*) > 0
