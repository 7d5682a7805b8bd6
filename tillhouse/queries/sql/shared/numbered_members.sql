SELECT *,
       CASE WHEN regexp_full_match(member_id, '[0-9]+') THEN TRY_CAST(member_id AS BIGINT) END AS number,
       loaded_at = (SELECT max(loaded_at) FROM raw_members) AS is_current
FROM typed_members
