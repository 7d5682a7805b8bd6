SELECT *, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY member_id ORDER BY updated_at) AS valid_to
FROM member_winners w
WHERE updated_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM member_winners e
    WHERE e.member_id = w.member_id AND e.loaded_at < w.loaded_at AND e.updated_at >= w.updated_at)
