WITH made AS (
    SELECT DISTINCT * FROM contact_attempts SEMI JOIN campaigns USING (campaign_id)
),
credited AS (
    SELECT campaign_id, total
    FROM order_headers JOIN made USING (account_id)
    WHERE outcome IN ('declined', 'callback', 'accepted')
      AND started_at < ordered_at AND started_at >= ordered_at - INTERVAL 336 HOUR
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY started_at DESC, attempt_id DESC) = 1
),
effort AS (
    SELECT campaign_id, attempt_cost, count(attempt_id) AS attempts
    FROM campaigns LEFT JOIN made USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id, attempts, count(credited.campaign_id) AS orders,
       coalesce(sum(total), 0)::DOUBLE AS booked, (attempts * attempt_cost)::DOUBLE AS cost,
       booked / nullif(cost, 0) AS booked_per_cost
FROM effort LEFT JOIN credited USING (campaign_id)
GROUP BY campaign_id, attempts, attempt_cost
