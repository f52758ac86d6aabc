WITH sold AS (
    SELECT l_partkey AS partkey,
           bool_or(o_orderdate::DATE BETWEEN '2001-04-02' AND '2001-06-30') AS lately,
           bool_or(o_orderdate::DATE BETWEEN '2001-01-02' AND '2001-04-01') AS earlier
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE l_partkey IS NOT NULL
    GROUP BY l_partkey
)
SELECT partkey,
       CASE WHEN lately AND earlier THEN 'kept'
            WHEN lately THEN 'added'
            ELSE 'dropped' END AS change
FROM sold
WHERE lately OR earlier
