WITH sales AS (
    SELECT *, ordered_at::DATE AS order_date,
           amount::DECIMAL(24, 2) * (1 - coalesce(discount, 0)) AS net
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
)
SELECT rep_id, rep_name, sum(net)::DOUBLE AS net, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT account_id) AS customers,
       count(*) FILTER (return_flag = 'R') / count(*) AS return_share
FROM sales LEFT JOIN reps USING (rep_id)
WHERE order_date BETWEEN '2025-04-02' AND '2025-06-30' AND rep_id IS NOT NULL
GROUP BY rep_id, rep_name
