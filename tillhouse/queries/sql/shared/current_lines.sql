SELECT * FROM typed_lines
QUALIFY row_number() OVER (PARTITION BY _id_str ORDER BY loaded_at DESC, updated_at DESC NULLS LAST) = 1
