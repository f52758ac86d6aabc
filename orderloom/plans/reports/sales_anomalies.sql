WITH days AS (
    SELECT unnest(generate_series(
        min(ordered_at)::DATE, DATE '2025-06-30', INTERVAL 1 DAY
    ))::DATE AS day
    FROM order_headers
),
placed AS (
    SELECT region, ordered_at::DATE AS day, total
    FROM order_headers JOIN accounts USING (account_id)
    WHERE region IS NOT NULL
),
daily AS (
    SELECT region, day, coalesce(sum(total), 0)::DECIMAL(30, 4) AS booked
    FROM (SELECT * FROM days, (SELECT DISTINCT region FROM placed))
    LEFT JOIN placed USING (region, day)
    GROUP BY region, day
),
compared AS (
    SELECT today.*, past.booked AS earlier,
           median(past.booked) OVER (PARTITION BY today.region, today.day) AS usual
    FROM daily today
    JOIN daily past
      ON past.region = today.region AND today.day - past.day IN (7, 14, 21, 28, 35, 42, 49, 56)
),
assessed AS (
    SELECT region, day, booked, usual, median(abs(earlier - usual)) AS spread
    FROM compared
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT region, day, booked::DOUBLE AS booked, usual::DOUBLE AS usual, spread::DOUBLE AS spread,
       (booked - usual) / spread AS score
FROM assessed
WHERE spread > 0 AND abs(booked - usual) > 5 * spread AND 4 * abs(booked - usual) > abs(usual)
