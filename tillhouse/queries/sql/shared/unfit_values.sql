-- A value is unfit if the document has one where the typed row has none.
WITH examined AS (
    SELECT 'members' AS table_name, member_id AS row_key, load_date, raw_data, to_json(t) AS typed
    FROM (SELECT TYPED(members), load_date, raw_data FROM raw_members
          WHERE loaded_at = (SELECT max(loaded_at) FROM raw_members)) t
    UNION ALL SELECT 'transactions', _id_str, load_date, raw_data, to_json(t)
    FROM (SELECT TYPED(transactions), load_date, raw_data FROM raw_transactions
          QUALIFY row_number() OVER (
              PARTITION BY _id_str ORDER BY loaded_at DESC, updated_at DESC NULLS LAST) = 1) t
    UNION ALL SELECT 'daily_member_summary', _id, load_date, raw_data, to_json(t)
    FROM (SELECT TYPED(daily_member_summary), load_date, raw_data FROM raw_daily_summaries
          QUALIFY row_number() OVER (
              PARTITION BY _id ORDER BY loaded_at DESC, updated_at DESC NULLS LAST) = 1) t
), gaps AS (
    SELECT *, json_type(TRY_CAST(raw_data AS JSON), CASE
               WHEN column_name = '_id_str' THEN '/_id/$binary/base64'
               WHEN column_name = 'member_id' AND table_name = 'members' THEN '/_id'
               WHEN column_name = 'jan_code' THEN '/jan_code/$numberLong'
               WHEN regexp_matches(column_name, '_(at|date)$') THEN '/' || column_name || '/$date'
               ELSE '/' || column_name END) AS sent
    FROM (SELECT *, unnest(json_keys(typed)) AS column_name FROM examined)
    WHERE column_name NOT IN ('ym', 'ymd') AND json_type(typed, '/' || column_name) = 'NULL'
)
SELECT table_name, row_key, column_name,
       IF(sent NOT IN ('OBJECT', 'ARRAY') AND (column_name = 'member_id' AND table_name = 'members'
              OR column_name IN ('_id', '_id_str', 'email', 'member_name', 'gender', 'zip_code',
                                 'card_number', 'member_rank', 'register_no', 'transaction_time',
                                 'product_name')),
          'too_long', 'not_convertible') AS reason,
       load_date, raw_data
FROM gaps WHERE sent != 'NULL'
