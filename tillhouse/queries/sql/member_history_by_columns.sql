WITH opened AS (
    SELECT member_id, member_name, zip_code, member_rank, loaded_at AS valid_from FROM member_winners
    QUALIFY [member_name, zip_code, member_rank] IS DISTINCT FROM
        lag([member_name, zip_code, member_rank]) OVER (PARTITION BY member_id ORDER BY loaded_at)
)
SELECT *, lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from) AS valid_to FROM opened
