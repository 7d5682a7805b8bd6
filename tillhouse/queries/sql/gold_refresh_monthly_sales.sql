SELECT as_of AS loaded_at, ym, count(DISTINCT card_number) AS buyer_count,
       count(*) AS transaction_count,
       sum(TRY_CAST(unit_price::HUGEINT * quantity AS BIGINT))::BIGINT AS total_sales
FROM line_states GROUP BY as_of, ym
