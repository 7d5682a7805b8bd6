WITH RECURSIVE traits AS (
    SELECT member_id, 'card' AS kind, card_number AS trait FROM typed_members
    UNION SELECT member_id, 'email',
                 translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM typed_members
), links AS (
    SELECT DISTINCT a.member_id AS here, b.member_id AS there
    FROM traits a JOIN traits b USING (kind, trait)
    WHERE trait != '' AND a.member_id != b.member_id
), reached (member_id, other) AS (
    SELECT DISTINCT member_id, member_id FROM traits WHERE member_id IS NOT NULL
    UNION SELECT member_id, there FROM reached JOIN links ON here = other
)
SELECT member_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY member_id
