SELECT load_date, collection_name, load_type, IF(loads, 'SUCCESS', 'FAILED') AS status,
       IF(loads, documents, 0) AS rows_loaded,
       (SELECT coalesce(IF(a.load_type = 'FULL', arg_max(documents, load_date), sum(documents)), 0)
        FROM attempted_loads e
        WHERE e.loads AND e.collection_name = a.collection_name AND e.load_date <= a.load_date
       )::BIGINT AS table_rows,
       (load_date + INTERVAL 25 HOURS) AT TIME ZONE 'Asia/Tokyo' AS executed_at
FROM attempted_loads a
