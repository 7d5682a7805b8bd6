WITH moments AS (
    SELECT moment, lead(moment) OVER (ORDER BY moment) AS next_moment,
           (SELECT max(loaded_at) FROM raw_members WHERE loaded_at <= moment) AS member_load,
           (SELECT max(loaded_at) FROM raw_daily_summaries WHERE loaded_at <= moment) AS summary_load
    FROM (SELECT loaded_at AS moment FROM raw_members UNION SELECT loaded_at FROM raw_daily_summaries)
), marts AS (
    SELECT moment, next_moment, s.member_id, member_name,
           [count(*), count(*) FILTER (has_purchased), count(*) FILTER (has_returned)] AS days
    FROM moments JOIN summary_states s ON as_of = summary_load
    JOIN numbered_members m ON m.loaded_at = member_load AND m.number = s.member_id
    GROUP BY moment, next_moment, s.member_id, member_name
)
SELECT coalesce(n.moment, o.next_moment) AS loaded_at, coalesce(n.member_id, o.member_id) AS member_id,
       coalesce(n.member_name, o.member_name) AS member_name,
       CASE WHEN o.days IS NULL THEN 'ADDED' WHEN n.days IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       n.days[1] AS total_days, n.days[2] AS purchase_days, n.days[3] AS return_days
FROM marts n FULL JOIN (SELECT * FROM marts WHERE next_moment IS NOT NULL) o
  ON n.moment = o.next_moment AND n.member_id = o.member_id
 AND n.member_name IS NOT DISTINCT FROM o.member_name
WHERE n.days IS DISTINCT FROM o.days
