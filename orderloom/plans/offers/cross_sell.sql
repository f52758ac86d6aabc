WITH bought AS (
    SELECT DISTINCT order_id, account_id, brand
    FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
    WHERE ordered_at::DATE <= '2025-06-30' AND brand IS NOT NULL
),
weights AS (
    SELECT a.brand AS own_brand, b.brand, count(*) AS weight
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.brand <> b.brand
    GROUP BY ALL
    HAVING count(*) >= 5
),
owned AS (
    SELECT DISTINCT account_id, brand FROM bought WHERE account_id IS NOT NULL
),
scores AS (
    SELECT account_id, weights.brand, sum(weight)::BIGINT AS score
    FROM owned JOIN weights ON own_brand = owned.brand
    GROUP BY ALL
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, brand) AS rank,
       brand, score
FROM scores ANTI JOIN owned USING (account_id, brand)
QUALIFY rank <= 3
