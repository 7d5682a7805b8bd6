WITH items AS (SELECT *, count(*) OVER (PARTITION BY jan_code) AS baskets FROM basket_items)
SELECT a.jan_code AS jan_a, b.jan_code AS jan_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.jan_code < b.jan_code
GROUP BY a.jan_code, b.jan_code, a.baskets, b.baskets HAVING count(*) >= 5
