WITH steps AS (
    SELECT member_id, loaded_at, lag(member_rank) OVER (PARTITION BY member_id ORDER BY loaded_at) AS old_rank,
           member_rank AS new_rank, ['REGULAR', 'SILVER', 'GOLD', 'PLATINUM'] AS ladder
    FROM member_winners WHERE member_rank IS NOT NULL
)
SELECT * EXCLUDE (ladder), CASE sign(list_position(ladder, new_rank) - list_position(ladder, old_rank))
           WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'other' END AS direction
FROM steps WHERE old_rank != new_rank
