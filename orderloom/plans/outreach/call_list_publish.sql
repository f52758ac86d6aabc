WITH buyers AS (
    SELECT account_id, coalesce(sum(total), 0) AS spent, count(DISTINCT ordered_at::DATE) AS dates,
           min(ordered_at)::DATE AS first_date, max(ordered_at)::DATE AS last_date,
           CASE WHEN last_date < '2025-04-02' THEN 'lapsed'
                WHEN dates >= 3
                 AND DATE '2025-06-30' - last_date > (last_date - first_date) / (dates - 1)
                THEN 'due' END AS reason
    FROM order_headers
    WHERE ordered_at::DATE <= '2025-06-30'
    GROUP BY account_id
),
refusing AS (
    SELECT account_id
    FROM consent_log
    WHERE channel = 'phone' AND recorded_at::DATE <= '2025-06-30'
    GROUP BY account_id
    HAVING NOT first(allowed ORDER BY recorded_at DESC, allowed)
),
resting AS (
    SELECT account_id
    FROM contact_attempts
    WHERE started_at::DATE BETWEEN '2025-06-24' AND '2025-06-30'
)
SELECT rep_id, row_number() OVER (PARTITION BY rep_id ORDER BY spent DESC, account_id) AS rank,
       account_id, reason, phone, spent::DOUBLE AS booked
FROM accounts JOIN buyers USING (account_id) JOIN reps USING (rep_id)
ANTI JOIN refusing USING (account_id)
ANTI JOIN resting USING (account_id)
WHERE reason IS NOT NULL AND (left_on IS NULL OR left_on > '2025-06-30')
  AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7 AND regexp_matches(phone, '[1-9]')
QUALIFY rank <= 20
