-- A successful full load starts a new era of its table, in which each day is loaded once.
WITH calls AS (
    SELECT c.*, documents, coalesce(quarantined = 0, false) AS loads,
           count(*) FILTER (quarantined = 0 AND load_type = 'FULL')
               OVER (PARTITION BY c.collection_name ORDER BY called_at, call_id) AS era
    FROM load_calls c LEFT JOIN export_files USING (collection_name, load_date)
), written AS (
    SELECT *, IF(loads AND row_number() OVER (PARTITION BY collection_name, era, load_date
                                              ORDER BY called_at, call_id) = 1, documents, 0) AS rows_loaded
    FROM calls
)
SELECT call_id, IF(loads, 'SUCCESS', 'FAILED') AS status, rows_loaded,
       CASE WHEN collection_name IN ('members', 'transactions', 'daily_member_summary')
            THEN sum(rows_loaded) OVER (PARTITION BY collection_name, era ORDER BY called_at, call_id)
       END::BIGINT AS table_rows,
       CASE WHEN loads THEN 'OK: ' || collection_name || ' (' || load_type || ') for ' || load_date
       END AS message
FROM written
