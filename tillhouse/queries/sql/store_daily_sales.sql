WITH traded AS (
    SELECT store_code, sale_day AS day, coalesce(sum(amount), 0) AS sales,
           count(DISTINCT transaction_id) AS receipts
    FROM sold_lines WHERE store_code IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL
), days AS (
    SELECT DISTINCT store_code,
           unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY))::DATE AS day
    FROM traded
)
SELECT d.store_code, d.day,
       coalesce(sum(sales) FILTER (t.day = d.day), 0)::BIGINT AS sales,
       coalesce(sum(receipts) FILTER (t.day = d.day), 0)::BIGINT AS receipts,
       coalesce(sum(sales) FILTER (t.day >= d.day - 6), 0)::BIGINT AS sales_7d,
       coalesce(sum(sales) FILTER (t.day >= date_trunc('month', d.day)), 0)::BIGINT AS sales_month_to_date
FROM days d LEFT JOIN traded t ON t.store_code = d.store_code AND t.day BETWEEN d.day - 30 AND d.day
GROUP BY d.store_code, d.day
