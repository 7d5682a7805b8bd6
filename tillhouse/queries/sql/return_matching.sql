SELECT r._id_str AS return_id, r.card_number, r.jan_code, p._id_str AS purchase_id,
       r.sale_day - p.sale_day AS days_held, r.unit_price - p.unit_price AS price_difference
FROM sold_lines r LEFT JOIN sold_lines p
  ON p.card_number = r.card_number AND p.jan_code = r.jan_code AND p.transaction_date <= r.transaction_date
 AND p.quantity > 0 AND p._id_str IS NOT NULL
WHERE r.quantity < 0 AND r._id_str IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r._id_str ORDER BY p.transaction_date DESC, p._id_str) = 1
