WITH checkouts AS (
    SELECT DISTINCT card_number, transaction_id, transaction_date AS moment FROM typed_lines
    WHERE card_number IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY card_number ORDER BY moment) AS gap FROM checkouts
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY card_number ORDER BY moment) AS trip
    FROM gaps
)
SELECT card_number, min(moment) AS trip_start, max(moment) AS trip_end, count(*) AS checkouts
FROM numbered GROUP BY card_number, trip
