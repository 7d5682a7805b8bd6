SELECT ym, count(DISTINCT card_number) AS buyer_count, count(*) AS transaction_count,
       sum(amount)::BIGINT AS total_sales
FROM sold_lines GROUP BY ym
