WITH loads AS (
    SELECT loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_load
    FROM (SELECT DISTINCT loaded_at FROM raw_members)
), newer AS (SELECT loaded_at, * EXCLUDE (load_date, loaded_at) FROM typed_members),
older AS (
    SELECT next_load AS loaded_at, newer.* EXCLUDE (loaded_at)
    FROM newer JOIN loads USING (loaded_at) WHERE next_load IS NOT NULL
), changes AS (
    SELECT 'INSERT' AS change_action, * FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL SELECT 'DELETE', * FROM (FROM older EXCEPT ALL FROM newer)
)
SELECT loaded_at, change_action,
       member_id IS NOT NULL
           AND count(DISTINCT change_action) OVER (PARTITION BY loaded_at, member_id) = 2 AS is_update,
       * EXCLUDE (loaded_at, change_action)
FROM changes
