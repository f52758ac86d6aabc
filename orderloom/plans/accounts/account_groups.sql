WITH RECURSIVE tree AS (
    SELECT account_id, account_id AS root_id, 0::BIGINT AS depth
    FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, root_id, depth + 1
    FROM tree JOIN accounts child ON child.parent_id = tree.account_id
),
families AS (
    SELECT root_id, count(DISTINCT account_id) AS group_accounts,
           coalesce(sum(total) FILTER (ordered_at::DATE <= '2025-06-30'), 0)::DOUBLE AS group_booked
    FROM tree LEFT JOIN order_headers USING (account_id)
    GROUP BY root_id
)
SELECT account_id, root_id, depth, group_accounts, group_booked
FROM accounts LEFT JOIN tree USING (account_id) LEFT JOIN families USING (root_id)
