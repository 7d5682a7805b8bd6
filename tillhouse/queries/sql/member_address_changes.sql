SELECT n.member_id, row_number() OVER (PARTITION BY n.member_id ORDER BY n.valid_from) AS change_no,
       n.valid_from AS changed_at, o.zip_code AS old_zip, n.zip_code AS new_zip
FROM member_versions n JOIN member_versions o ON o.member_id = n.member_id AND o.valid_to = n.valid_from
WHERE n.zip_code IS DISTINCT FROM o.zip_code
