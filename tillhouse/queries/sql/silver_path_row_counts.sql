SELECT 'transactions' AS table_name, 'stream' AS path, count(*) AS row_count FROM merged_lines
UNION ALL
SELECT 'transactions', 'batch',
       count(DISTINCT _id_str) + count(DISTINCT loaded_at) FILTER (_id_str IS NULL)
FROM typed_lines
UNION ALL SELECT 'transactions', 'full_refresh', count(*) FROM current_lines
UNION ALL SELECT 'daily_member_summary', 'stream', count(*) FROM merged_summaries
UNION ALL
SELECT 'daily_member_summary', 'batch',
       count(DISTINCT _id) + count(DISTINCT loaded_at) FILTER (_id IS NULL)
FROM typed_summaries
UNION ALL SELECT 'daily_member_summary', 'full_refresh', count(*) FROM current_summaries
