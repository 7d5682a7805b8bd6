WITH lines AS (
    SELECT 'stream' AS path, * FROM merged_lines UNION ALL SELECT 'batch', * FROM current_lines
), summaries AS (
    SELECT 'stream' AS path, * FROM merged_summaries UNION ALL SELECT 'batch', * FROM current_summaries
), marts AS (
    SELECT path, 'monthly_sales_summary' AS mart, ym, MAP {
               'buyer_count': count(DISTINCT card_number), 'transaction_count': count(*),
               'total_sales': sum(TRY_CAST(unit_price::HUGEINT * quantity AS BIGINT))::BIGINT} AS measures
    FROM lines GROUP BY path, ym
    UNION ALL BY NAME
    SELECT path, 'monthly_active_members' AS mart, ym,
           MAP {'active_member_count': count(DISTINCT member_id)} AS measures
    FROM summaries WHERE has_purchased GROUP BY path, ym
    UNION ALL BY NAME
    SELECT path, 'member_purchase_summary' AS mart, s.member_id, member_name, MAP {
               'total_days': count(*), 'purchase_days': count(*) FILTER (has_purchased),
               'return_days': count(*) FILTER (has_returned)} AS measures
    FROM summaries s JOIN numbered_members m ON s.member_id = m.number AND is_current
    GROUP BY path, s.member_id, member_name
)
SELECT mart, ym, member_id, member_name, key AS measure,
       max(value) FILTER (path = 'stream') AS stream_value, max(value) FILTER (path = 'batch') AS batch_value
FROM (SELECT *, unnest(map_entries(measures), recursive := true) FROM marts)
GROUP BY ALL HAVING stream_value IS DISTINCT FROM batch_value
