SELECT * FROM numbered_members WHERE is_current AND card_number IS NOT NULL AND member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY updated_at DESC NULLS LAST, member_id) = 1
