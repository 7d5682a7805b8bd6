WITH planned AS (
    SELECT d.load_date, c.*, coalesce(f.quarantined = 0, false) AS loads, f.documents
    FROM (SELECT DISTINCT load_date FROM export_files) d
    JOIN (VALUES (1, 'members', 'FULL'), (2, 'transactions', 'DAILY'),
                 (3, 'daily_member_summary', 'DAILY')) c (step, collection_name, load_type) ON true
    LEFT JOIN export_files f USING (load_date, collection_name)
)
SELECT * FROM planned p
WHERE NOT EXISTS (
    SELECT 1 FROM planned e WHERE e.load_date = p.load_date AND e.step < p.step AND NOT e.loads)
