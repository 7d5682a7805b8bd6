WITH used AS (
    SELECT * FROM sold_lines WHERE ym IS NOT NULL AND store_code IS NOT NULL AND jan_code IS NOT NULL
), names AS (
    SELECT jan_code, product_name FROM used WHERE product_name IS NOT NULL GROUP BY jan_code, product_name
    QUALIFY row_number() OVER (PARTITION BY jan_code ORDER BY count(*) DESC, product_name) = 1
), totals AS (
    SELECT ym, store_code, jan_code, coalesce(sum(amount), 0)::BIGINT AS sales,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM used GROUP BY ALL
)
SELECT ym, store_code,
       (row_number() OVER (PARTITION BY ym, store_code ORDER BY sales DESC, jan_code))::INT AS position,
       jan_code, product_name, sales, units
FROM totals LEFT JOIN names USING (jan_code) QUALIFY position <= 10
