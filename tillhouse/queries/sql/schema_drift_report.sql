WITH fields AS (
    SELECT table_name, load_date, field.key AS field_name, field.type
    FROM raw_documents, json_each(TRY_CAST(raw_data AS JSON)) field
    WHERE json_type(TRY_CAST(raw_data AS JSON)) = 'OBJECT'
), known AS (
    SELECT 'members' AS table_name, json_keys(to_json(t))[2:-3] AS names
    FROM (SELECT TYPED(members) FROM (SELECT '{}' AS raw_data)) t
    UNION ALL SELECT 'transactions', json_keys(to_json(t))[2:-3]
    FROM (SELECT TYPED(transactions) FROM (SELECT '{}' AS raw_data)) t
    UNION ALL SELECT 'daily_member_summary', json_keys(to_json(t))[2:-3]
    FROM (SELECT TYPED(daily_member_summary) FROM (SELECT '{}' AS raw_data)) t
)
SELECT table_name, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_kind,
       count(*) AS documents, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       field_name = '_id' OR list_contains(names, field_name) AS is_known
FROM fields JOIN known USING (table_name) GROUP BY ALL
