SELECT DISTINCT transaction_id, jan_code FROM current_lines
WHERE quantity > 0 AND transaction_id IS NOT NULL AND jan_code IS NOT NULL
