WITH periods AS (
    SELECT 'members' AS table_name, registered_at AS tokyo FROM current_members
    UNION ALL SELECT 'transactions', transaction_date FROM current_lines
    UNION ALL SELECT 'daily_member_summary', created_at FROM current_summaries
), moved AS (
    SELECT *, (tokyo AT TIME ZONE 'Asia/Tokyo') AT TIME ZONE zone AS moment
    FROM periods, (VALUES ('UTC'), ('America/New_York')) zones (zone)
)
SELECT zone, table_name, strftime(tokyo, '%Y%m') AS tokyo_ym, strftime(moment, '%Y%m') AS ym,
       count(*) AS row_count, count(*) FILTER (tokyo::DATE != moment::DATE) AS day_changed,
       min(moment) AS first_time, max(moment) AS last_time
FROM moved GROUP BY ALL
