SELECT o_custkey AS custkey, count(DISTINCT o_orderdate::DATE) AS order_dates,
       max(o_orderdate)::DATE AS last_order_date, DATE '2001-06-30' - last_order_date AS days_since,
       (last_order_date - min(o_orderdate)::DATE) / (order_dates - 1) AS mean_gap_days
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate::DATE <= '2001-06-30'
GROUP BY o_custkey
HAVING order_dates >= 3 AND days_since > mean_gap_days
