WITH promises AS (
    SELECT rep_id, callback_at,
           (SELECT min(started_at) FROM contact_attempts later
            WHERE later.account_id = promise.account_id AND later.started_at > promise.started_at)
               AS followed_at
    FROM (SELECT DISTINCT * FROM contact_attempts) promise
    WHERE outcome = 'callback' AND callback_at::DATE <= '2025-06-30'
)
SELECT rep_id, count(*) AS promises,
       count(*) FILTER (
           followed_at BETWEEN callback_at - INTERVAL 1 HOUR AND callback_at + INTERVAL 1 HOUR
       ) AS kept,
       count(*) FILTER (followed_at < callback_at - INTERVAL 1 HOUR) AS early,
       count(*) FILTER (
           followed_at > callback_at + INTERVAL 1 HOUR
           AND followed_at <= callback_at + INTERVAL 168 HOUR
       ) AS late,
       count(*) FILTER (followed_at IS NULL OR followed_at > callback_at + INTERVAL 168 HOUR)
           AS missed
FROM promises
GROUP BY rep_id
