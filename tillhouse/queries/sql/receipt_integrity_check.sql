SELECT transaction_id, count(*) AS line_count,
       list(item_index ORDER BY item_index) IS DISTINCT FROM generate_series(1, count(*)) AS bad_numbering,
       greatest(count(DISTINCT store_code), count(DISTINCT card_number),
                count(DISTINCT transaction_date)) > 1 AS mixed_header,
       count(*) FILTER (abs(amount_include_tax::HUGEINT * 100
                            - amount_exclude_tax * (100 + tax_rate::HUGEINT)) > 100) AS bad_tax_lines
FROM current_lines WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING bad_numbering OR mixed_header OR bad_tax_lines > 0
