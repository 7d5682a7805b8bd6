WITH pairs AS (
    SELECT 'transactions' AS table_name, s._id_str AS row_key, to_json(s) AS stream, to_json(b) AS batch,
           s.updated_at AS stream_updated_at, b.updated_at AS batch_updated_at,
           s.loaded_at AS stream_loaded_at, b.loaded_at AS batch_loaded_at
    FROM merged_lines s JOIN current_lines b ON s._id_str = b._id_str
    UNION ALL
    SELECT 'daily_member_summary', s._id, to_json(s), to_json(b),
           s.updated_at, b.updated_at, s.loaded_at, b.loaded_at
    FROM merged_summaries s JOIN current_summaries b ON s._id = b._id
)
SELECT table_name, row_key,
       array_to_string([name FOR name IN json_keys(stream)[:-3]
                        IF json_extract(stream, name) != json_extract(batch, name)], ',') AS differing_columns,
       stream_updated_at, batch_updated_at, stream_loaded_at, batch_loaded_at
FROM pairs WHERE differing_columns != ''
