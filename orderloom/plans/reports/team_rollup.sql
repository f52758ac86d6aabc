WITH RECURSIVE teams (head, member) AS (
    SELECT rep_id, rep_id FROM reps
    UNION
    SELECT head, rep_id FROM teams JOIN reps ON manager_id = member
)
SELECT head AS rep_id, count(DISTINCT member) AS team_size,
       coalesce(sum(total) FILTER (member = head), 0)::DOUBLE AS own_booked,
       count(order_id) AS team_orders, coalesce(sum(total), 0)::DOUBLE AS team_booked,
       count(DISTINCT account_id) AS team_customers
FROM teams
LEFT JOIN order_headers
  ON order_headers.rep_id = member AND ordered_at::DATE BETWEEN '2025-04-02' AND '2025-06-30'
GROUP BY head
