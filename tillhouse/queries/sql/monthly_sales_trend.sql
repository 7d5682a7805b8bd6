WITH months AS (
    SELECT ym, strptime(ym, '%Y%m') AS first_day, total_sales, active_member_count
    FROM sales_mart FULL JOIN active_mart USING (ym) WHERE ym IS NOT NULL
)
SELECT m.ym, row_number() OVER (ORDER BY m.ym) AS position, m.total_sales, m.active_member_count,
       (sum(coalesce(m.total_sales, 0)) OVER (ORDER BY m.ym))::BIGINT AS running_sales,
       m.total_sales / nullif(p.total_sales, 0) AS month_ratio,
       m.total_sales / nullif(y.total_sales, 0) AS year_ratio
FROM months m
LEFT JOIN months p ON p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.first_day = m.first_day - INTERVAL 1 YEAR
