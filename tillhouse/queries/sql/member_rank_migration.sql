WITH steps AS (
    SELECT loaded_at AS newer, lag(loaded_at) OVER (ORDER BY loaded_at) AS older
    FROM (SELECT DISTINCT loaded_at FROM raw_members) QUALIFY older IS NOT NULL
), n AS (SELECT newer, member_id, member_rank FROM member_winners JOIN steps ON loaded_at = newer),
o AS (SELECT newer, member_id, member_rank FROM member_winners JOIN steps ON loaded_at = older)
SELECT newer AS loaded_at,
       CASE WHEN o.member_id IS NULL THEN 'joined' WHEN n.member_id IS NULL THEN 'left'
            ELSE 'stayed' END AS movement,
       o.member_rank AS from_rank, n.member_rank AS to_rank, count(*) AS members
FROM n FULL JOIN o USING (newer, member_id) GROUP BY ALL
