SELECT * FROM current_lines WHERE transaction_date > TIMESTAMP '2026-02-22 01:00:00'
