SELECT unnest(['csv', 'json', 'parquet']) AS file_format, o_orderkey, o_custkey, o_orderstatus,
       o_totalprice, o_orderdate, o_orderpriority
FROM orders
