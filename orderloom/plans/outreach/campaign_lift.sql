WITH members AS (
    SELECT DISTINCT campaign_id, account_id, holdout,
           EXISTS (
               SELECT 1 FROM order_headers
               WHERE order_headers.account_id = campaign_members.account_id
                 AND ordered_at::DATE BETWEEN starts_on AND starts_on + 29
           ) AS bought
    FROM campaign_members JOIN campaigns USING (campaign_id)
),
counted AS (
    SELECT campaign_id, count(*) FILTER (NOT holdout) AS targeted,
           count(*) FILTER (NOT holdout AND bought) AS targeted_buyers,
           count(*) FILTER (holdout) AS held, count(*) FILTER (holdout AND bought) AS held_buyers,
           targeted_buyers / nullif(targeted, 0) AS p, held_buyers / nullif(held, 0) AS q
    FROM campaigns LEFT JOIN members USING (campaign_id)
    GROUP BY campaign_id
)
SELECT * EXCLUDE (p, q), p - q AS lift,
       sqrt(p * (1 - p) / targeted + q * (1 - q) / held) AS std_error
FROM counted
