WITH reported AS (
    SELECT member_id, summary_date::DATE AS day, coalesce(sum(purchase_amount), 0)::BIGINT AS summary_amount
    FROM current_summaries GROUP BY ALL
), rung_up AS (
    SELECT number AS member_id, sale_day AS day, coalesce(sum(amount_include_tax), 0)::BIGINT AS line_amount
    FROM sold_lines JOIN card_holders USING (card_number) GROUP BY ALL
)
SELECT *, CASE WHEN line_amount IS NULL THEN 'only_summary' WHEN summary_amount IS NULL THEN 'only_lines'
               ELSE 'differs' END AS finding
FROM reported FULL JOIN rung_up USING (member_id, day)
WHERE member_id IS NOT NULL AND day IS NOT NULL AND summary_amount IS DISTINCT FROM coalesce(line_amount, 0)
