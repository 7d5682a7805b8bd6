WITH days AS (
    SELECT unnest(['members', 'transactions', 'daily_member_summary']) AS collection_name, day::DATE AS load_date
    FROM generate_series(DATE '2026-02-15', DATE '2026-02-21', INTERVAL 1 DAY) expected (day)
    UNION SELECT table_name, load_date FROM raw_documents
    UNION SELECT collection_name, load_date FROM load_log
    WHERE collection_name IN ('members', 'transactions', 'daily_member_summary')
), counted AS (
    SELECT *,
           (SELECT count(*) FROM load_log l WHERE l.collection_name = d.collection_name
               AND l.load_date = d.load_date AND status = 'SUCCESS') AS successes,
           (SELECT count(*) FROM raw_documents r WHERE r.table_name = d.collection_name
               AND r.load_date = d.load_date) AS bronze_rows
    FROM days d
)
SELECT *, CASE WHEN successes + bronze_rows = 0 THEN 'missed' WHEN bronze_rows = 0 THEN 'empty_success'
               WHEN successes = 0 THEN 'unlogged' WHEN successes > 1 THEN 'repeated' ELSE 'ok' END AS finding
FROM counted
