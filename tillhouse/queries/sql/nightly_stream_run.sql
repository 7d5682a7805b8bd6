-- Silver holds what was loaded up to the last night on which all three loads succeeded.
WITH last_merge AS (SELECT max(load_date) AS day FROM attempted_loads WHERE step = 3 AND loads),
offered_lines AS (
    SELECT *, min(load_date) OVER same_key AS first_day,
           first_value(updated_at) OVER (same_key ORDER BY load_date, updated_at DESC NULLS LAST) AS first_update
    FROM landed_lines WHERE load_date <= (SELECT day FROM last_merge)
    WINDOW same_key AS (PARTITION BY _id_str)
), lines AS (
    SELECT * FROM offered_lines WHERE _id_str IS NULL OR first_update IS NOT NULL OR load_date = first_day
    QUALIFY _id_str IS NULL
        OR row_number() OVER (PARTITION BY _id_str ORDER BY updated_at DESC NULLS LAST, load_date) = 1
), offered_summaries AS (
    SELECT *, min(load_date) OVER same_key AS first_day,
           first_value(updated_at) OVER (same_key ORDER BY load_date, updated_at DESC NULLS LAST) AS first_update
    FROM landed_summaries WHERE load_date <= (SELECT day FROM last_merge)
    WINDOW same_key AS (PARTITION BY _id)
), summaries AS (
    SELECT * FROM offered_summaries WHERE _id IS NULL OR first_update IS NOT NULL OR load_date = first_day
    QUALIFY _id IS NULL
        OR row_number() OVER (PARTITION BY _id ORDER BY updated_at DESC NULLS LAST, load_date) = 1
), marts AS (
    SELECT 'monthly_sales_summary' AS mart, ym, count(DISTINCT card_number) AS buyer_count,
           count(*) AS transaction_count, sum(amount)::BIGINT AS total_sales
    FROM lines GROUP BY ym
    UNION ALL BY NAME
    SELECT 'monthly_active_members' AS mart, ym, count(DISTINCT member_id) AS active_member_count
    FROM summaries WHERE has_purchased GROUP BY ym
    UNION ALL BY NAME
    SELECT 'member_purchase_summary' AS mart, s.member_id, member_name, count(*) AS total_days,
           count(*) FILTER (has_purchased) AS purchase_days, count(*) FILTER (has_returned) AS return_days
    FROM summaries s JOIN landed_members m ON s.member_id = m.number
    WHERE m.load_date = (SELECT max(load_date) FROM attempted_loads WHERE step = 1 AND loads)
    GROUP BY s.member_id, member_name
)
SELECT mart, ym, member_id, member_name, * EXCLUDE (mart, ym, member_id, member_name) FROM marts
