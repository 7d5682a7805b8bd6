WITH closed AS (
    SELECT member_id FROM current_members WHERE member_id IS NOT NULL
    GROUP BY member_id HAVING bool_and(is_active IS FALSE)
), accounts AS (
    SELECT *, coalesce(member_id IN (FROM closed), false) AS is_closed FROM numbered_members
), numbers AS (
    SELECT number FROM accounts WHERE is_closed
    EXCEPT SELECT number FROM accounts WHERE is_current AND NOT is_closed
), cards AS (
    SELECT card_number FROM accounts WHERE is_closed
    EXCEPT SELECT card_number FROM accounts WHERE is_current AND NOT is_closed
), members AS (
    SELECT *, if(member_id IS NULL, card_number IN (FROM cards), member_id IN (FROM closed)) IS TRUE
        AS goes
    FROM (
        SELECT 'BRONZE' AS layer, member_id, card_number FROM typed_members
        UNION ALL SELECT 'SILVER', member_id, card_number FROM current_members
        UNION ALL SELECT 'HISTORY', member_id, card_number FROM member_versions
    )
), summaries AS (
    SELECT *, (member_id IN (FROM numbers)
               OR TRY_CAST(regexp_extract(_id, '^([0-9]+)-', 1) AS BIGINT) IN (FROM numbers)) IS TRUE
        AS goes
    FROM (
        SELECT 'BRONZE' AS layer, _id, member_id FROM typed_summaries
        UNION ALL SELECT 'SILVER', _id, member_id FROM current_summaries
    )
), lines AS (
    SELECT *, (card_number IN (FROM cards)) IS TRUE AS is_blanked
    FROM (
        SELECT 'BRONZE' AS layer, card_number FROM typed_lines
        UNION ALL SELECT 'SILVER', card_number FROM current_lines
    )
), rebuilt AS (
    SELECT DISTINCT number, member_name FROM accounts WHERE is_current AND NOT is_closed
    AND number IN (SELECT member_id FROM summaries WHERE layer = 'SILVER' AND NOT goes)
)
SELECT layer, if(layer = 'HISTORY', 'member_history', 'members') AS table_name,
       count(*) AS rows_before, count(*) FILTER (NOT goes) AS rows_after, 0::BIGINT AS rows_blanked,
       count(DISTINCT member_id) FILTER (NOT goes) AS ids_after
FROM members GROUP BY layer
UNION ALL
SELECT layer, 'daily_member_summary', count(*), count(*) FILTER (NOT goes), 0,
       count(DISTINCT member_id) FILTER (NOT goes)
FROM summaries GROUP BY layer
UNION ALL
SELECT layer, 'transactions', count(*), count(*), count(*) FILTER (is_blanked),
       count(DISTINCT card_number) FILTER (NOT is_blanked)
FROM lines GROUP BY layer
UNION ALL
SELECT 'GOLD', 'member_purchase_summary', (SELECT count(*) FROM member_mart), count(*), 0,
       count(DISTINCT number)
FROM rebuilt
