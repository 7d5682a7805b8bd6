SELECT DISTINCT * EXCLUDE (ym, ymd, load_date, loaded_at) FROM typed_lines WHERE _id_str IS NOT NULL
