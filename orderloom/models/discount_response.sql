WITH points AS (
    SELECT category, coalesce(discount, 0)::DOUBLE AS x, ln(quantity) AS y
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN order_headers USING (order_id) JOIN products USING (product_id)
    WHERE ordered_at::DATE <= '2025-06-30' AND quantity > 0 AND category IS NOT NULL
)
SELECT category, count(*) AS lines,
       CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM points
GROUP BY category
