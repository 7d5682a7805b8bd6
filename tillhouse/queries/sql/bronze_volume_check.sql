WITH checks AS (
    SELECT unnest(['members', 'transactions', 'daily_member_summary']) AS name,
           (load_date + INTERVAL 26 HOURS) AT TIME ZONE 'Asia/Tokyo' AS checked_at
    FROM (SELECT DISTINCT load_date FROM raw_documents)
), loads AS (SELECT table_name, loaded_at, count(*) AS size FROM raw_documents GROUP BY ALL)
SELECT 'BRONZE.' || upper(name) AS table_name,
       coalesce(IF(name = 'members', arg_max(size, loaded_at), sum(size)), 0)::BIGINT AS row_count,
       IF(row_count = 0, 'ALERT', 'OK') AS status, checked_at
FROM checks LEFT JOIN loads ON loads.table_name = name AND loaded_at <= checked_at
GROUP BY name, checked_at
