WITH bought AS (
    SELECT DISTINCT account_id, ordered_at::DATE AS day, category,
           dense_rank() OVER (PARTITION BY account_id ORDER BY ordered_at::DATE) AS visit
    FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
    WHERE ordered_at::DATE <= '2025-06-30' AND account_id IS NOT NULL AND category IS NOT NULL
),
flows AS (
    SELECT a.account_id, a.visit, a.category AS from_category, b.category AS to_category,
           b.day - a.day AS gap
    FROM bought a JOIN bought b ON b.account_id = a.account_id AND b.visit = a.visit + 1
),
departures AS (
    SELECT from_category, count(DISTINCT (account_id, visit)) AS all_steps
    FROM flows
    GROUP BY from_category
)
SELECT from_category, to_category, count(*) AS steps, count(*) / all_steps AS share,
       avg(gap) AS mean_gap_days
FROM flows JOIN departures USING (from_category)
GROUP BY from_category, to_category, all_steps
