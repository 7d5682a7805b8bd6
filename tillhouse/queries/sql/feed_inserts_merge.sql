WITH inserted AS (
    SELECT TYPED(transactions), load_date, loaded_at FROM transaction_feed WHERE change_action = 'INSERT'
), offered AS (
    SELECT * FROM inserted
    QUALIFY _id_str IS NULL
        OR row_number() OVER (PARTITION BY _id_str ORDER BY updated_at DESC NULLS LAST, loaded_at) = 1
), accepted AS (
    SELECT o.* FROM offered o LEFT JOIN merged_lines s ON o._id_str = s._id_str
    WHERE s._id_str IS NULL OR o.updated_at > s.updated_at
)
SELECT * FROM accepted
UNION ALL SELECT * FROM merged_lines ANTI JOIN accepted USING (_id_str)
