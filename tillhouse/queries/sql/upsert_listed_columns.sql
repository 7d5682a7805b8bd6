WITH first_reported AS (
    SELECT * FROM typed_summaries
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY loaded_at, updated_at DESC NULLS LAST) = 1
)
SELECT c.* REPLACE (f.member_id AS member_id, f.summary_date AS summary_date,
                    f.created_at AS created_at, f.ym AS ym, f.ymd AS ymd)
FROM current_summaries c JOIN first_reported f ON c._id = f._id
