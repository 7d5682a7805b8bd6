SELECT store_code, date_trunc('hour', transaction_date) AS hour_start, count(*) AS line_count,
       coalesce(sum(amount), 0)::BIGINT AS sales
FROM sold_lines WHERE transaction_date IS NOT NULL GROUP BY ALL
