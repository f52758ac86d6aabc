SELECT account_id, product_id, count(DISTINCT ordered_at::DATE) AS order_dates,
       max(ordered_at)::DATE AS last_order_date, DATE '2025-06-30' - last_order_date AS days_since,
       sum(quantity) / order_dates AS usual_units,
       (last_order_date - min(ordered_at)::DATE) / (order_dates - 1) AS mean_gap_days
FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
WHERE ordered_at::DATE <= '2025-06-30' AND account_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND return_flag IS DISTINCT FROM 'R'
GROUP BY account_id, product_id
HAVING order_dates >= 3 AND days_since > mean_gap_days AND days_since / 3 <= mean_gap_days
