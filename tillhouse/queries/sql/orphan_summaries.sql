SELECT _id, member_id, summary_date, purchase_amount,
       (SELECT max(loaded_at) FROM numbered_members WHERE number = s.member_id) AS last_listed_at
FROM current_summaries s
WHERE member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM numbered_members WHERE is_current AND number = s.member_id)
