WITH days AS (
    SELECT member_id, day, day - lag(day) OVER w AS gap, day - (row_number() OVER w)::INT AS run
    FROM purchase_dates WINDOW w AS (PARTITION BY member_id ORDER BY day)
), streaks AS (
    SELECT member_id, count(*) AS longest_streak, min(day) AS streak_start FROM days GROUP BY member_id, run
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, min(day)) = 1
)
SELECT member_id, count(*) AS purchase_days, min(day) AS first_day, max(day) AS last_day,
       median(gap)::DOUBLE AS median_gap, max(gap) AS longest_gap, longest_streak, streak_start
FROM days JOIN streaks USING (member_id) GROUP BY ALL
