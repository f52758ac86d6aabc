WITH tickets AS (
    SELECT c_mktsegment AS segment, o_totalprice::VARCHAR::DECIMAL(22, 2) AS price
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    WHERE o_orderdate::DATE <= '2001-06-30' AND isfinite(o_totalprice)
)
SELECT segment, count(*) AS orders, avg(price) AS mean_booked,
       list(price ORDER BY price)[ceil(0.5 * count(*))::BIGINT]::DOUBLE AS median_booked,
       list(price ORDER BY price)[ceil(0.9 * count(*))::BIGINT]::DOUBLE AS p90_booked
FROM tickets
GROUP BY segment
