SELECT member_id, summary_date::DATE AS day, sum(purchase_amount) AS amount
FROM current_summaries
WHERE has_purchased AND member_id IS NOT NULL AND summary_date IS NOT NULL
GROUP BY ALL
