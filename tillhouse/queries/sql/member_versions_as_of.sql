SELECT o.member_id, (SELECT count(*) FROM member_versions v WHERE v.member_id = o.member_id) AS version_count,
       o.member_rank, o.zip_code, o.valid_from, t.member_id IS NOT NULL AS known_then,
       t.member_rank AS rank_then, t.zip_code AS zip_then,
       EXISTS (SELECT 1 FROM current_members m WHERE m.member_id = o.member_id) AS still_listed
FROM member_versions o LEFT JOIN member_versions t
  ON t.member_id = o.member_id AND t.valid_from <= TIMESTAMP '2026-01-01'
 AND coalesce(t.valid_to > TIMESTAMP '2026-01-01', true)
WHERE o.valid_to IS NULL
