WITH counted AS (
    SELECT DISTINCT ym, member_id FROM current_summaries
    WHERE has_purchased AND ym IS NOT NULL AND member_id IS NOT NULL
), purchased AS (
    SELECT DISTINCT strftime(day, '%Y%m') AS ym, member_id FROM purchase_dates
)
SELECT ym, count(c.member_id) AS counted_members, count(p.member_id) AS purchasing_members,
       count(*) - count(p.member_id) AS counted_without_purchase,
       count(*) - count(c.member_id) AS purchased_uncounted
FROM counted c FULL JOIN purchased p USING (ym, member_id) GROUP BY ym
