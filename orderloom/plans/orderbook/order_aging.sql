WITH buckets (bucket, low, high) AS (
    VALUES ('0-29', 0, 29), ('30-59', 30, 59), ('60-89', 60, 89), ('90+', 90, 99999999)
)
SELECT bucket, count(o_orderkey) AS open_orders,
       sum(coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(22, 2)), 0))::DOUBLE AS booked
FROM buckets
LEFT JOIN orders
  ON o_orderstatus IN ('O', 'P') AND DATE '2001-06-30' - o_orderdate::DATE BETWEEN low AND high
GROUP BY bucket
