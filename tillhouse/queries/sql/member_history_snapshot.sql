SELECT * EXCLUDE (loaded_at, valid_from, valid_to),
       sha256(member_id || '|' || epoch_us(updated_at)) AS scd_id,
       updated_at AS scd_updated_at, valid_from, valid_to
FROM member_versions
