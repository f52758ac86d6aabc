SELECT r_name AS region, c_mktsegment AS segment, count(*) AS open_orders,
       count(DISTINCT o_custkey) AS customers,
       sum(coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(22, 2)), 0))::DOUBLE AS booked
FROM orders
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
WHERE o_orderstatus IN ('O', 'P')
  AND o_orderdate::DATE BETWEEN '2001-04-02' AND '2001-06-30'
GROUP BY r_name, c_mktsegment
