WITH RECURSIVE teams (head, member) AS (
    SELECT rep_id, rep_id FROM reps
    UNION
    SELECT head, rep_id FROM teams JOIN reps ON manager_id = member
),
own AS (
    SELECT rep_id,
           (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM rep_quotas) q
            WHERE q.rep_id = reps.rep_id AND month BETWEEN '2025-04-01' AND '2025-06-30') AS quota,
           (SELECT coalesce(sum(total), 0) FROM order_headers h
            WHERE h.rep_id = reps.rep_id
              AND ordered_at::DATE BETWEEN '2025-04-01' AND '2025-05-15') AS booked
    FROM reps
),
summed AS (
    SELECT head AS rep_id, sum(quota) AS quota, sum(booked) AS booked
    FROM teams JOIN own ON rep_id = member
    GROUP BY head
)
SELECT rep_id, o.quota::DOUBLE AS quota, o.booked::DOUBLE AS booked,
       if(o.quota > 0, o.booked::DOUBLE / o.quota::DOUBLE, NULL) AS attainment,
       if(o.quota > 0, greatest(o.quota - o.booked, 0)::DOUBLE / 46, NULL) AS needed_per_day,
       t.quota::DOUBLE AS team_quota, t.booked::DOUBLE AS team_booked,
       if(t.quota > 0, t.booked::DOUBLE / t.quota::DOUBLE, NULL) AS team_attainment,
       if(t.quota > 0, greatest(t.quota - t.booked, 0)::DOUBLE / 46, NULL) AS team_needed_per_day
FROM own o JOIN summed t USING (rep_id)
