WITH steps AS (
    SELECT *, lag(member_rank) OVER w AS previous_rank, row_number() OVER w = 1 AS gold_from_start
    FROM member_versions WINDOW w AS (PARTITION BY member_id ORDER BY valid_from)
)
SELECT member_id, valid_from AS reached_at, previous_rank, gold_from_start,
       count(*) FILTER (previous_rank IS DISTINCT FROM 'GOLD') OVER (PARTITION BY member_id) AS times_reached
FROM steps WHERE member_rank = 'GOLD'
QUALIFY valid_from = min(valid_from) OVER (PARTITION BY member_id)
