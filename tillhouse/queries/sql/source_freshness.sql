WITH checks AS (
    SELECT unnest(['members', 'transactions', 'daily_member_summary']) AS table_name, checked_at
    FROM generate_series(TIMESTAMPTZ '2026-02-15 00:00:00+00', TIMESTAMPTZ '2026-02-25 00:00:00+00',
                         INTERVAL 1 HOUR) hours (checked_at)
)
SELECT c.table_name, checked_at, loaded_at AS last_loaded_at,
       (epoch_us(checked_at) - epoch_us(loaded_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours >= 48 THEN 'error' WHEN age_hours >= 36 THEN 'warn'
            ELSE 'pass' END AS status
FROM checks c ASOF LEFT JOIN (SELECT DISTINCT table_name, loaded_at FROM raw_documents) l
  ON c.table_name = l.table_name AND checked_at >= loaded_at
