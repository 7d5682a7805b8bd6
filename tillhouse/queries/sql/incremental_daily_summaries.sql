SELECT * FROM typed_summaries
QUALIFY row_number() OVER (
    PARTITION BY _id, CASE WHEN _id IS NULL THEN loaded_at END
    ORDER BY loaded_at DESC, updated_at DESC NULLS LAST) = 1
