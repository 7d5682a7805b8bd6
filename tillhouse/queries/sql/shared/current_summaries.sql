SELECT * FROM typed_summaries
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY loaded_at DESC, updated_at DESC NULLS LAST) = 1
