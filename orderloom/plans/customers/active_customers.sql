SELECT c_custkey, c_name, c_nationkey, c_mktsegment
FROM customer
WHERE c_custkey IN (
    SELECT o_custkey FROM orders WHERE o_orderdate::DATE BETWEEN '2001-04-02' AND '2001-06-30'
)
