WITH active AS (SELECT DISTINCT member_id, date_trunc('month', day) AS month FROM purchase_dates),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active),
states AS (
    SELECT m.month, bool_or(a.month = m.month) AS is_active, min(a.month) = m.month AS is_new,
           bool_or(a.month = m.month - INTERVAL 1 MONTH) AS was_active
    FROM months m JOIN active a ON a.month <= m.month GROUP BY m.month, member_id
)
SELECT strftime(month, '%Y%m') AS ym, count(*) FILTER (is_active) AS active_members,
       count(*) FILTER (is_new) AS new_members, count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM states GROUP BY month
