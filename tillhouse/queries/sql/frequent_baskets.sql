WITH RECURSIVE whole AS (SELECT count(DISTINCT transaction_id) AS n FROM basket_items),
found (transaction_id, products) AS (
    SELECT DISTINCT transaction_id, []::BIGINT[] FROM basket_items
    UNION ALL
    SELECT transaction_id, list_append(products, jan_code)
    FROM found JOIN basket_items USING (transaction_id)
    WHERE len(products) = 0 OR jan_code > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, jan_code) >= (SELECT greatest(5, n / 1000) FROM whole)
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM whole) AS support
FROM found WHERE len(products) > 0 GROUP BY products
