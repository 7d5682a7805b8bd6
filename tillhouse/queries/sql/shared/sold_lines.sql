SELECT *,
       TRY_CAST(unit_price::HUGEINT * quantity AS BIGINT) AS amount,
       transaction_date::DATE AS sale_day
FROM current_lines
