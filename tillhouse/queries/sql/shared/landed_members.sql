SELECT TYPED(members), load_date,
       CASE WHEN regexp_full_match(member_id, '[0-9]+') THEN TRY_CAST(member_id AS BIGINT) END AS number
FROM loaded_documents WHERE collection_name = 'members'
