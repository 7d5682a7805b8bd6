SELECT ym, count(DISTINCT member_id) AS active_member_count
FROM current_summaries WHERE has_purchased GROUP BY ym
