WITH totals AS (
    SELECT store_code, jan_code, sum(amount) AS sales FROM sold_lines
    WHERE store_code IS NOT NULL AND jan_code IS NOT NULL GROUP BY ALL HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER w AS position, sum(sales) OVER w AS so_far,
           sum(sales) OVER (PARTITION BY store_code) AS whole
    FROM totals WINDOW w AS (PARTITION BY store_code ORDER BY sales DESC, jan_code)
)
SELECT store_code, jan_code, position, sales::BIGINT AS sales, so_far / whole AS cumulative_share,
       CASE WHEN 10 * (so_far - sales) < 7 * whole THEN 'A' WHEN 10 * (so_far - sales) < 9 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
