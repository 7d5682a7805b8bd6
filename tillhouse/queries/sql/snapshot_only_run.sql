WITH days AS (
    SELECT load_date AS day, max(load_date) FILTER (loads) OVER (ORDER BY load_date) AS export_day
    FROM attempted_loads WHERE step = 1
), listed AS (
    SELECT day, member_id, updated_at FROM days JOIN landed_members ON load_date = export_day
), steps AS (
    SELECT day, member_id, max(updated_at) AS newest, max(max(updated_at)) OVER (
        PARTITION BY member_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open
    FROM listed WHERE member_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY day, member_id
)
SELECT day AS load_date,
       (SELECT count(*) FROM listed WHERE day = d.day) AS rows_in,
       (SELECT count(*) FROM listed WHERE day = d.day AND (member_id IS NULL OR updated_at IS NULL))
           AS unusable,
       (SELECT count(*) FROM steps WHERE day = d.day AND open IS NULL) AS added,
       (SELECT count(*) FROM steps WHERE day = d.day AND newest > open) AS changed,
       (SELECT count(*) FROM steps WHERE day = d.day AND newest <= open) AS unchanged,
       (SELECT count(*) FROM (SELECT member_id FROM steps WHERE day <= d.day
                              EXCEPT SELECT member_id FROM listed WHERE day = d.day)) AS absent,
       (SELECT count(*) FROM steps WHERE day <= d.day AND coalesce(newest > open, true)) AS versions,
       (SELECT count(DISTINCT member_id) FROM steps WHERE day <= d.day) AS open_versions
FROM days d
