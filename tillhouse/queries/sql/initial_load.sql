WITH first_day AS (SELECT min(load_date) AS load_date FROM export_files),
members AS (SELECT * FROM landed_members JOIN first_day USING (load_date)),
lines AS (
    SELECT * FROM landed_lines JOIN first_day USING (load_date)
    QUALIFY _id_str IS NULL OR row_number() OVER (PARTITION BY _id_str ORDER BY updated_at DESC NULLS LAST) = 1
), summaries AS (
    SELECT * FROM landed_summaries JOIN first_day USING (load_date)
    QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT 'BRONZE' AS layer, name AS table_name,
       (SELECT count(*) FROM loaded_documents JOIN first_day USING (load_date)
        WHERE collection_name = name) AS row_count
FROM (VALUES ('members'), ('transactions'), ('daily_member_summary')) names (name)
UNION ALL SELECT 'SILVER', 'members', count(*) FROM members
UNION ALL SELECT 'SILVER', 'transactions', count(*) FROM lines
UNION ALL SELECT 'SILVER', 'daily_member_summary', count(*) FROM summaries
UNION ALL SELECT 'GOLD', 'monthly_sales_summary', count(*) FROM (SELECT DISTINCT ym FROM lines)
UNION ALL SELECT 'GOLD', 'monthly_active_members', count(*)
FROM (SELECT DISTINCT ym FROM summaries WHERE has_purchased)
UNION ALL SELECT 'GOLD', 'member_purchase_summary', count(*)
FROM (SELECT DISTINCT number, member_name FROM summaries s JOIN members ON s.member_id = number)
