SELECT (row_number() OVER (ORDER BY purchase_days DESC, member_id, member_name NULLS LAST))::INT AS position, *
FROM member_mart QUALIFY position <= 10
