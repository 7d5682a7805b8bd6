-- The lines of export files, blank ones included.
WITH located AS (
    SELECT line_id, file_path, line_text AS raw_data,
           regexp_extract(file_path, '(members|transactions|daily_member_summary)\.json\.gz', 1)
               AS collection_name,
           try_strptime(regexp_extract(file_path, 'ymd=([0-9]{8})', 1), '%Y%m%d')::DATE AS load_date
    FROM landing_lines
)
SELECT *, trim(raw_data, ' ' || chr(9)) = '' AS is_blank,
       NOT is_blank AND NOT json_valid(raw_data) AS is_malformed
FROM located
WHERE collection_name != ''
  AND file_path = strftime(load_date, 'ym=%Y%m/ymd=%Y%m%d/') || collection_name || '.json.gz'
