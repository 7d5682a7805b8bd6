WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM purchase_dates
)
SELECT d.day, count(DISTINCT member_id) FILTER (p.day = d.day) AS active_1d,
       count(DISTINCT member_id) FILTER (p.day > d.day - 7) AS active_7d,
       count(DISTINCT member_id) AS active_30d
FROM days d LEFT JOIN purchase_dates p ON p.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
