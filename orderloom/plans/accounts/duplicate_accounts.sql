WITH RECURSIVE details AS (
    SELECT account_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS detail
    FROM accounts
    WHERE email LIKE '%@%'
    UNION ALL
    SELECT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM accounts
    WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
),
links AS (
    SELECT a.account_id AS one, b.account_id AS other FROM details a JOIN details b USING (detail)
),
reach (origin, reached) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT origin, other FROM reach JOIN links ON one = reached
)
SELECT origin AS account_id, first(reached ORDER BY created_on, reached) AS master_id,
       count(*) AS cluster_size
FROM reach JOIN accounts ON accounts.account_id = reached
GROUP BY origin
