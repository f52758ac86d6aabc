WITH sales AS (
    SELECT region, segment, channel, h.rep_id, category, brand,
           (amount * (1 - coalesce(discount, 0)) * 10000::HUGEINT)::HUGEINT AS net,
           if(year(ordered_at) = 2024, net, 0) AS earlier,
           if(year(ordered_at) = 2025, net, 0) AS later
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN order_headers h USING (order_id)
    LEFT JOIN accounts USING (account_id)
    LEFT JOIN products USING (product_id)
    WHERE year(ordered_at) IN (2024, 2025) AND quarter(ordered_at) = 2
), growth AS (
    SELECT if(sum(earlier) = 0, 1, sum(later)) AS above,
           if(sum(earlier) = 0, 1, sum(earlier)) AS below
    FROM sales
), slices AS (
    SELECT region, segment, channel, rep_id, category, brand,
           count(*) AS lines, sum(earlier) AS earlier, sum(later) AS later
    FROM sales
    GROUP BY CUBE (region, segment, channel, rep_id, category, brand)
    HAVING (grouping(region) = 1 OR region IS NOT NULL)
       AND (grouping(segment) = 1 OR segment IS NOT NULL)
       AND (grouping(channel) = 1 OR channel IS NOT NULL)
       AND (grouping(rep_id) = 1 OR rep_id IS NOT NULL)
       AND (grouping(category) = 1 OR category IS NOT NULL)
       AND (grouping(brand) = 1 OR brand IS NOT NULL)
), narrowing AS (
    -- Of the slices that agree in all attributes but one, that without it holds the most lines.
    SELECT *
    FROM slices
    QUALIFY lines < max(lines) OVER ()
        AND (region IS NULL
             OR lines < max(lines) OVER (PARTITION BY segment, channel, rep_id, category, brand))
        AND (segment IS NULL
             OR lines < max(lines) OVER (PARTITION BY region, channel, rep_id, category, brand))
        AND (channel IS NULL
             OR lines < max(lines) OVER (PARTITION BY region, segment, rep_id, category, brand))
        AND (rep_id IS NULL
             OR lines < max(lines) OVER (PARTITION BY region, segment, channel, category, brand))
        AND (category IS NULL
             OR lines < max(lines) OVER (PARTITION BY region, segment, channel, rep_id, brand))
        AND (brand IS NULL
             OR lines < max(lines) OVER (PARTITION BY region, segment, channel, rep_id, category))
)
SELECT row_number() OVER (
           ORDER BY abs(later * below - earlier * above) DESC, region NULLS FIRST,
                    segment NULLS FIRST, channel NULLS FIRST, rep_id NULLS FIRST,
                    category NULLS FIRST, brand NULLS FIRST
       ) AS rank,
       region, segment, channel, rep_id, category, brand,
       earlier / 10000 AS net_before,
       later / 10000 AS net_after,
       (later * below - earlier * above) / below / 10000 AS excess
FROM narrowing, growth
QUALIFY rank <= 50
