SELECT as_of AS loaded_at, ym, count(DISTINCT member_id) AS active_member_count
FROM summary_states WHERE has_purchased GROUP BY as_of, ym
