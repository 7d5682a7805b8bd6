WITH arrivals AS (
    SELECT *, load_date - transaction_date::DATE AS days_late FROM typed_lines WHERE _id_str IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id_str ORDER BY loaded_at, updated_at DESC NULLS LAST) = 1
)
SELECT loaded_at, ym, store_code, count(*) AS late_lines,
       coalesce(sum(TRY_CAST(unit_price::HUGEINT * quantity AS BIGINT)), 0)::BIGINT AS late_sales,
       max(days_late) AS max_days_late
FROM arrivals WHERE days_late > 0 AND loaded_at > (SELECT min(loaded_at) FROM raw_transactions)
GROUP BY ALL
