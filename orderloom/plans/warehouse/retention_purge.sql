WITH active AS (
    SELECT account_id FROM order_headers WHERE status IN ('O', 'P') OR ordered_at >= '2024-07-01'
    UNION
    SELECT account_id FROM shop_events WHERE event_time >= '2024-07-01'
    UNION
    SELECT account_id FROM contact_attempts
    WHERE started_at >= '2024-07-01' AND outcome IN ('accepted', 'callback')
),
judged AS (
    SELECT accounts.*, created_on < '2024-07-01' AND active.account_id IS NULL AS erased
    FROM accounts LEFT JOIN active ON accounts.account_id = active.account_id
)
SELECT account_id, erased, if(erased, 'erased', account_name) AS account_name,
       if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone,
       if(erased, 0, coalesce(tried, 0)) AS attempts, if(erased, 0, coalesce(seen, 0)) AS events,
       coalesce(sold, 0) AS lines, if(erased, 0, coalesce(remarked, 0)) AS remarks
FROM judged
LEFT JOIN (SELECT account_id, count(*) AS tried FROM contact_attempts GROUP BY 1) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS seen FROM shop_events GROUP BY ALL) USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS sold, count(remark) AS remarked
    FROM order_lines JOIN order_headers USING (order_id)
    GROUP BY ALL
) USING (account_id)
