SELECT 'members' AS table_name, loaded_at, member_id AS row_key, updated_at FROM typed_members
UNION ALL SELECT 'transactions', loaded_at, _id_str, updated_at FROM typed_lines
UNION ALL SELECT 'daily_member_summary', loaded_at, _id, updated_at FROM typed_summaries
