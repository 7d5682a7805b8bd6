WITH times AS (
    SELECT 'members' AS table_name, unnest(['registered_at', 'last_visit_at', 'updated_at']) AS field_name,
           unnest([registered_at, last_visit_at, updated_at]) AS moment
    FROM typed_members
    UNION ALL SELECT 'transactions', unnest(['transaction_date', 'created_at', 'updated_at']),
           unnest([transaction_date, created_at, updated_at])
    FROM typed_lines
    UNION ALL SELECT 'daily_member_summary', unnest(['summary_date', 'created_at', 'updated_at']),
           unnest([summary_date, created_at, updated_at])
    FROM typed_summaries
)
SELECT table_name, field_name, strftime(moment, '%Y%m') AS ym, strftime(moment, '%Y%m%d') AS ymd,
       count(*) AS documents, min(moment) AS first_time, max(moment) AS last_time
FROM times GROUP BY ALL
