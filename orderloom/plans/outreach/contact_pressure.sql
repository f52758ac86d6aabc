WITH made AS (
    SELECT DISTINCT attempt_id, account_id, started_at::DATE AS made_on FROM contact_attempts
)
SELECT account_id, day, count(*) FILTER (made_on = day) AS attempts, count(*) AS recent_attempts
FROM (SELECT DISTINCT account_id, made_on AS day FROM made) JOIN made USING (account_id)
WHERE made_on BETWEEN day - 6 AND day
GROUP BY account_id, day
HAVING count(*) > 3
