SELECT transaction_id, card_number, receipt_time, row_number() OVER w AS entry_no, points,
       (sum(points) OVER w)::BIGINT AS balance
FROM whole_receipts WHERE card_number IS NOT NULL AND receipt_time IS NOT NULL
WINDOW w AS (PARTITION BY card_number ORDER BY receipt_time, transaction_id)
