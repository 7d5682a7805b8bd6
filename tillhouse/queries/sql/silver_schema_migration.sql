-- The stream merge as if both columns had always existed.
WITH documents AS (
    SELECT TYPED(transactions), load_date, loaded_at,
           TRY_CAST(raw_data AS JSON) -> '/payment_type' AS payment,
           TRY_CAST(raw_data AS JSON) -> '/coupon/code' AS coupon
    FROM raw_transactions
), offered AS (
    SELECT *, first_value(loaded_at) OVER in_turn AS first_load,
           first_value(updated_at) OVER in_turn AS first_update
    FROM documents
    WINDOW in_turn AS (PARTITION BY _id_str ORDER BY loaded_at, updated_at DESC NULLS LAST)
)
SELECT * EXCLUDE (payment, coupon, first_load, first_update),
       CASE WHEN json_type(payment) NOT IN ('OBJECT', 'ARRAY') AND length(payment ->> '$') <= 1000
            THEN payment ->> '$' END AS payment_type,
       CASE WHEN json_type(coupon) NOT IN ('OBJECT', 'ARRAY') AND length(coupon ->> '$') <= 1000
            THEN coupon ->> '$' END AS coupon_code
FROM offered WHERE _id_str IS NULL OR first_update IS NOT NULL OR loaded_at = first_load
QUALIFY _id_str IS NULL
    OR row_number() OVER (PARTITION BY _id_str ORDER BY updated_at DESC NULLS LAST, loaded_at) = 1
