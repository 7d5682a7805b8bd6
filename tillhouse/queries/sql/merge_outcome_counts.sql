-- A load's row was accepted if it stands in Silver right after that load.
WITH accepted AS (
    SELECT 'transactions' AS table_name, loaded_at, count(_id_str) AS accepted
    FROM line_states WHERE loaded_at = as_of GROUP BY ALL
    UNION ALL SELECT 'daily_member_summary', loaded_at, count(_id)
    FROM summary_states WHERE loaded_at = as_of GROUP BY ALL
), arrivals AS (
    SELECT *, loaded_at = min(loaded_at) OVER (PARTITION BY table_name, row_key) AS is_first
    FROM keyed_documents WHERE table_name != 'members'
)
SELECT table_name, loaded_at, count(*) AS rows_in, count(*) - count(row_key) AS keyless,
       count(row_key) - count(DISTINCT row_key) AS duplicates,
       count(DISTINCT row_key) FILTER (is_first) AS inserted,
       coalesce(max(accepted), 0) - inserted AS updated,
       count(DISTINCT row_key) - coalesce(max(accepted), 0) AS ignored
FROM arrivals LEFT JOIN accepted USING (table_name, loaded_at) GROUP BY table_name, loaded_at
