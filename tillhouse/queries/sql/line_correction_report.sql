WITH winners AS (
    SELECT _id_str, loaded_at, to_json(t) AS typed FROM typed_lines t WHERE _id_str IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY _id_str, loaded_at ORDER BY updated_at DESC NULLS LAST) = 1
), pairs AS (
    SELECT *, lag(typed) OVER (PARTITION BY _id_str ORDER BY loaded_at) AS earlier
    FROM winners QUALIFY earlier IS NOT NULL
), cells AS (
    SELECT loaded_at, column_name,
           json_extract_string(typed, '/' || column_name) AS new_value,
           json_extract_string(earlier, '/' || column_name) AS old_value
    FROM (SELECT *, unnest(json_keys(typed)) AS column_name FROM pairs)
    WHERE column_name NOT IN ('ym', 'ymd', 'load_date', 'loaded_at')
)
SELECT loaded_at, column_name, count(*) AS resent,
       count(*) FILTER (new_value IS DISTINCT FROM old_value) AS changed,
       count(*) FILTER (new_value IS NULL AND old_value IS NOT NULL) AS wiped
FROM cells GROUP BY ALL HAVING changed > 0
