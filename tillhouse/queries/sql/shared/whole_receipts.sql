SELECT transaction_id, min(transaction_date) AS receipt_time, min(store_code) AS store_code,
       min(card_number) AS card_number, count(*) AS line_count,
       count(DISTINCT jan_code) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::BIGINT AS sales,
       coalesce(sum(discount_amount), 0)::BIGINT AS discount,
       coalesce(sum(amount_include_tax), 0)::BIGINT AS paid,
       coalesce(bool_or(quantity < 0), false) AS has_return,
       coalesce(sum(points_earned), 0)::BIGINT AS points
FROM sold_lines WHERE transaction_id IS NOT NULL GROUP BY transaction_id
