SELECT s.member_id, member_name, count(*) AS total_days,
       count(*) FILTER (has_purchased) AS purchase_days, count(*) FILTER (has_returned) AS return_days
FROM current_summaries s JOIN numbered_members m ON s.member_id = m.number AND is_current
GROUP BY s.member_id, member_name
