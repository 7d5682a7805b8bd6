WITH members AS (
    SELECT member_id, DATE '2026-02-21' - max(day) AS recency_days, count(*) AS frequency,
           coalesce(sum(amount), 0)::BIGINT AS monetary
    FROM purchase_dates WHERE day <= DATE '2026-02-21' GROUP BY member_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM members
