WITH matched AS (
    SELECT l.ym, l.card_number, amount, v.member_rank,
           CASE WHEN l.card_number IS NULL THEN 'no_card' WHEN v.member_id IS NULL THEN 'no_version'
                ELSE 'matched' END AS link
    FROM sold_lines l LEFT JOIN member_versions v
      ON v.card_number = l.card_number AND valid_from <= transaction_date
     AND transaction_date < coalesce(valid_to, 'infinity')
    WHERE transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id_str ORDER BY valid_from DESC, v.member_id) = 1
)
SELECT ym, link, member_rank, count(*) AS line_count, count(DISTINCT card_number) AS buyer_count,
       coalesce(sum(amount), 0)::BIGINT AS total_sales
FROM matched GROUP BY ALL
