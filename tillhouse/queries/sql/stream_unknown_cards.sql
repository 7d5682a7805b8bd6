SELECT card_number, count(*) AS sightings, min(transaction_date) AS first_used,
       max(transaction_date) AS last_used,
       EXISTS (SELECT 1 FROM typed_members m WHERE m.card_number = l.card_number) AS formerly_listed
FROM typed_lines l ANTI JOIN current_members USING (card_number)
WHERE card_number IS NOT NULL GROUP BY l.card_number
