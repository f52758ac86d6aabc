WITH tries AS (
    SELECT channel, hour(started_at) AS start_hour, outcome,
           row_number() OVER (PARTITION BY account_id, campaign_id ORDER BY started_at, attempt_id)
               AS try_no
    FROM (SELECT DISTINCT * FROM contact_attempts)
    WHERE campaign_id IS NOT NULL
)
SELECT channel, start_hour, try_no, count(*) AS attempts,
       count(*) FILTER (outcome IN ('declined', 'callback', 'accepted')) AS reached,
       count(*) FILTER (outcome = 'accepted') AS accepted, reached / attempts AS reach_rate,
       accepted / nullif(reached, 0) AS accept_rate
FROM tries
GROUP BY channel, start_hour, try_no
