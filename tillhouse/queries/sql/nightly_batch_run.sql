WITH nights AS (SELECT load_date AS night FROM attempted_loads WHERE step = 3 AND loads),
members AS (SELECT night, m.* FROM landed_members m JOIN nights ON load_date = night),
lines AS (
    SELECT night, l.* FROM landed_lines l JOIN nights ON load_date <= night
    QUALIFY row_number() OVER (
        PARTITION BY night, _id_str,
            IF(_id_str IS NULL, (SELECT min(night) FROM nights WHERE night >= l.load_date), NULL)
        ORDER BY load_date DESC, updated_at DESC NULLS LAST) = 1
), summaries AS (
    SELECT night, s.* FROM landed_summaries s JOIN nights ON load_date <= night
    QUALIFY row_number() OVER (
        PARTITION BY night, _id,
            IF(_id IS NULL, (SELECT min(night) FROM nights WHERE night >= s.load_date), NULL)
        ORDER BY load_date DESC, updated_at DESC NULLS LAST) = 1
), member_rows AS (
    SELECT night, 'members' AS model,
           count(*) OVER (PARTITION BY night, member_id) > 1 OR member_id IS NULL OR email IS NULL
               OR is_active IS NULL OR registered_at IS NULL OR updated_at IS NULL AS errs,
           member_rank NOT IN ('REGULAR', 'SILVER', 'GOLD', 'PLATINUM') AS warns
    FROM members
), versions AS (
    SELECT night AS opened FROM members WHERE night NOT IN (SELECT night FROM member_rows WHERE errs)
    QUALIFY coalesce(updated_at > max(updated_at) OVER (
        PARTITION BY member_id ORDER BY night ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), model_rows AS (
    -- Every row that a model would have after each night, and whether it breaks an assertion.
    SELECT *, NULL::HUGEINT AS total FROM member_rows
    UNION ALL
    SELECT night, 'transactions',
           _id_str IS NULL OR transaction_date IS NULL OR transaction_date > night + INTERVAL 25 HOURS,
           false, NULL
    FROM lines
    UNION ALL
    SELECT night, 'daily_member_summary', _id IS NULL OR member_id IS NULL OR summary_date IS NULL,
           NOT EXISTS (SELECT 1 FROM members m WHERE m.night = s.night AND m.number = s.member_id), NULL
    FROM summaries s
    UNION ALL
    SELECT night, 'member_history', false, false, NULL FROM versions JOIN nights ON opened <= night
    UNION ALL
    SELECT night, 'monthly_sales_summary', ym IS NULL OR sum(amount) IS NULL, false, sum(amount)
    FROM lines GROUP BY night, ym
    UNION ALL
    SELECT night, 'monthly_active_members', ym IS NULL, false, count(DISTINCT member_id)
    FROM summaries WHERE has_purchased GROUP BY night, ym
    UNION ALL
    SELECT s.night, 'member_purchase_summary', count(*) OVER (PARTITION BY s.night, s.member_id) > 1,
           false, count(*) FILTER (has_purchased)
    FROM summaries s JOIN members m ON m.night = s.night AND m.number = s.member_id
    GROUP BY s.night, s.member_id, member_name
), models (model, sources) AS (
    VALUES ('members', []), ('transactions', []), ('daily_member_summary', []),
           ('member_history', ['members']), ('monthly_sales_summary', ['transactions']),
           ('monthly_active_members', ['daily_member_summary']),
           ('member_purchase_summary', ['daily_member_summary', 'members'])
), built AS (
    SELECT load_date, models.*, count(r.model) AS row_count, sum(total)::BIGINT AS total,
           CASE WHEN bool_or(errs) THEN 'error' WHEN bool_or(warns) THEN 'warn' ELSE 'pass' END AS status
    FROM (SELECT DISTINCT load_date FROM export_files) JOIN models ON true
    LEFT JOIN model_rows r ON r.night = load_date AND r.model = models.model
    GROUP BY ALL
), judged AS (
    SELECT *, load_date NOT IN (SELECT night FROM nights) OR EXISTS (
               SELECT 1 FROM built s
               WHERE s.load_date = b.load_date AND list_contains(b.sources, s.model) AND s.status = 'error'
           ) AS skipped
    FROM built b
)
SELECT load_date, model, IF(skipped, 'skipped', status) AS status,
       IF(skipped, NULL, row_count) AS row_count, IF(skipped, NULL, total) AS total
FROM judged
