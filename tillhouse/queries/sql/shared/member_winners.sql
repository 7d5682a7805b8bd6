SELECT * FROM typed_members WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id, loaded_at ORDER BY updated_at DESC NULLS LAST) = 1
