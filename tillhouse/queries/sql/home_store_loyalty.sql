WITH flows AS (
    SELECT home_store_id, store_code, coalesce(sum(amount), 0)::BIGINT AS sales
    FROM sold_lines JOIN card_holders USING (card_number)
    WHERE home_store_id IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
), rivals AS (
    SELECT * FROM flows WHERE store_code != home_store_id
    QUALIFY row_number() OVER (PARTITION BY home_store_id ORDER BY sales DESC, store_code) = 1
)
SELECT home_store_id, sum(f.sales)::BIGINT AS member_sales,
       sum(IF(f.store_code = home_store_id, f.sales, 0))::BIGINT AS home_sales,
       r.store_code AS rival_store, r.sales AS rival_sales,
       home_sales / nullif(member_sales, 0) AS home_share
FROM flows f LEFT JOIN rivals r USING (home_store_id) GROUP BY home_store_id, r.store_code, r.sales
