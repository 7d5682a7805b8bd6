SELECT ym, store_code, tax_rate, count(DISTINCT transaction_id) AS receipts, count(*) AS line_count,
       sum(amount_exclude_tax)::BIGINT AS net_sales,
       (sum(amount_include_tax) - sum(amount_exclude_tax))::BIGINT AS tax
FROM current_lines WHERE amount_exclude_tax IS NOT NULL AND amount_include_tax IS NOT NULL
GROUP BY ALL
