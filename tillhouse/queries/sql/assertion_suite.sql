WITH cells AS (
    SELECT table_name, column_name, value FROM asserted_values
    UNION ALL SELECT 'monthly_sales_summary', unnest(['ym', 'total_sales']), unnest([ym, total_sales::VARCHAR])
    FROM sales_mart
    UNION ALL SELECT 'monthly_active_members', 'ym', ym FROM active_mart
    UNION ALL SELECT 'member_purchase_summary', 'member_id', member_id::VARCHAR FROM member_mart
), required (table_name, columns) AS (
    VALUES ('members', ['member_id', 'email', 'is_active', 'registered_at', 'updated_at']),
           ('transactions', ['_id_str', 'transaction_date']),
           ('daily_member_summary', ['_id', 'member_id', 'summary_date']),
           ('monthly_sales_summary', ['ym', 'buyer_count', 'transaction_count', 'total_sales']),
           ('monthly_active_members', ['ym', 'active_member_count']),
           ('member_purchase_summary', ['member_id', 'total_days', 'purchase_days', 'return_days'])
), rules AS (
    SELECT table_name, unnest(columns) AS column_name, 'not_null' AS assertion, 'error' AS severity
    FROM required
    UNION ALL SELECT table_name, columns[1], 'unique', 'error' FROM required
    UNION ALL VALUES ('members', 'is_active', 'accepted_values', 'error'),
                     ('members', 'member_rank', 'accepted_values', 'warn'),
                     ('transactions', 'transaction_date', 'no_future_dates', 'error'),
                     ('daily_member_summary', 'has_purchased', 'accepted_values', 'error'),
                     ('daily_member_summary', 'has_returned', 'accepted_values', 'error'),
                     ('daily_member_summary', 'member_id', 'relationships', 'warn')
), tallies AS (SELECT *, count(*) AS copies FROM cells GROUP BY ALL)
SELECT table_name, column_name, assertion, coalesce(sum(CASE
           WHEN assertion = 'not_null' AND value IS NULL THEN copies
           WHEN value IS NULL THEN 0
           WHEN assertion = 'unique' AND copies > 1 THEN 1
           WHEN column_name = 'member_rank' AND value NOT IN ('REGULAR', 'SILVER', 'GOLD', 'PLATINUM')
               THEN copies
           WHEN assertion = 'no_future_dates' AND TRY_CAST(value AS TIMESTAMP) > TIMESTAMP '2026-02-22 01:00:00'
               THEN copies
           WHEN assertion = 'relationships' AND value NOT IN (
               SELECT number::VARCHAR FROM numbered_members WHERE is_current AND number IS NOT NULL)
               THEN copies
       END), 0)::BIGINT AS failures,
       severity, IF(failures = 0, 'pass', severity) AS status
FROM rules LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name, assertion, severity
