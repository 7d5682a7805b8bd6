WITH keyed AS (
    SELECT line_id, member_id AS row_key
    FROM (SELECT line_id, TYPED(members) FROM export_lines WHERE collection_name = 'members')
    UNION ALL SELECT line_id, _id_str
    FROM (SELECT line_id, TYPED(transactions) FROM export_lines WHERE collection_name = 'transactions')
    UNION ALL SELECT line_id, _id
    FROM (SELECT line_id, TYPED(daily_member_summary) FROM export_lines
          WHERE collection_name = 'daily_member_summary')
)
SELECT line_id, collection_name, load_date,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN json_type(TRY_CAST(raw_data AS JSON)) != 'OBJECT' THEN 'not_object'
            ELSE 'no_key' END AS problem,
       is_malformed AS aborts_load
FROM export_lines JOIN keyed USING (line_id) WHERE NOT is_blank AND row_key IS NULL
