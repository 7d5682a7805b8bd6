SELECT * EXCLUDE (points) FROM whole_receipts
