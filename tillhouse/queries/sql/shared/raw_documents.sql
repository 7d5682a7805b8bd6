SELECT 'members' AS table_name, * FROM raw_members
UNION ALL SELECT 'transactions', * FROM raw_transactions
UNION ALL SELECT 'daily_member_summary', * FROM raw_daily_summaries
