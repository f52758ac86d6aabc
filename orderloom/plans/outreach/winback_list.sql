WITH silent AS (
    SELECT n_name AS nation, c_custkey AS custkey, max(o_orderdate)::DATE AS last_order_date,
           sum(coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(22, 2)), 0)) AS spent
    FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
    WHERE o_orderdate::DATE <= '2001-06-30'
    GROUP BY n_name, c_custkey
    HAVING last_order_date < '2001-04-02'
)
SELECT nation, row_number() OVER (PARTITION BY nation ORDER BY spent DESC, custkey) AS rank,
       custkey, spent::DOUBLE AS booked, last_order_date
FROM silent
QUALIFY rank <= 10
