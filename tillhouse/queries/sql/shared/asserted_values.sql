-- One row per Silver row and column that an assertion looks at, with the value as text.
WITH members AS (
    SELECT member_id AS row_key, load_date, member_id, email, is_active::VARCHAR AS is_active, member_rank,
           registered_at::VARCHAR AS registered_at, updated_at::VARCHAR AS updated_at
    FROM current_members
), lines AS (
    SELECT _id_str AS row_key, load_date, _id_str, transaction_date::VARCHAR AS transaction_date
    FROM current_lines
), summaries AS (
    SELECT _id AS row_key, load_date, _id, member_id::VARCHAR AS member_id,
           summary_date::VARCHAR AS summary_date
    FROM current_summaries
)
SELECT 'members' AS table_name, * FROM members UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (member_id, email, is_active, member_rank, registered_at, updated_at))
UNION ALL SELECT 'transactions', * FROM lines UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (_id_str, transaction_date))
UNION ALL SELECT 'daily_member_summary', * FROM summaries UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (_id, member_id, summary_date))
