WITH missed AS (
    SELECT DISTINCT load_date FROM export_files ORDER BY load_date DESC LIMIT 1 OFFSET 1
), documents AS (
    SELECT *, load_date IN (FROM missed) AS is_late,
           if(load_date IN (FROM missed), DATE '9999-12-31', load_date) AS turn
    FROM (
        SELECT 'members' AS table_name, member_id AS row_key, ym, updated_at, load_date,
               NULL::BIGINT AS amount
        FROM landed_members
        UNION ALL SELECT 'transactions', _id_str, ym, updated_at, load_date, amount FROM landed_lines
        UNION ALL SELECT 'daily_member_summary', _id, ym, updated_at, load_date, purchase_amount
        FROM landed_summaries
    )
), offered AS (
    SELECT *, first_value(updated_at) OVER in_turn IS NULL AND turn > min(turn) OVER in_turn AS barred,
           max(turn) OVER (PARTITION BY path, is_final, table_name) AS last_turn
    FROM documents, (VALUES ('stream'), ('batch')) paths (path), (VALUES (false), (true)) s (is_final)
    WHERE is_final OR NOT is_late
    WINDOW in_turn AS (
        PARTITION BY path, is_final, table_name, row_key ORDER BY turn, updated_at DESC NULLS LAST)
), silver AS (
    FROM offered WHERE table_name = 'members' AND turn = last_turn
    UNION ALL
    FROM offered WHERE table_name != 'members' AND path = 'stream'
    QUALIFY row_key IS NULL OR 1 = row_number() OVER (
        PARTITION BY is_final, table_name, row_key ORDER BY barred, updated_at DESC NULLS LAST, turn)
    UNION ALL
    FROM offered WHERE table_name != 'members' AND path = 'batch'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_final, table_name, row_key, if(row_key IS NULL, turn, NULL)
        ORDER BY turn DESC, updated_at DESC NULLS LAST)
)
SELECT path, table_name, row_key, ym, updated_at, load_date, amount,
       EXISTS (FROM missed) AND EXISTS (
           FROM silver b
           WHERE NOT b.is_final AND b.path = f.path AND b.table_name = f.table_name
             AND b.row_key = f.row_key AND b.updated_at > coalesce(f.updated_at, '-infinity')
       ) AS went_back
FROM silver f WHERE is_final
