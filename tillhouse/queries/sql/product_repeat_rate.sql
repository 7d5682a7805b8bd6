WITH purchases AS (
    SELECT DISTINCT jan_code, card_number, sale_day FROM sold_lines
    WHERE quantity > 0 AND jan_code IS NOT NULL AND card_number IS NOT NULL AND sale_day IS NOT NULL
), trials AS (
    SELECT jan_code, lead(sale_day) OVER w - sale_day AS wait FROM purchases
    WINDOW w AS (PARTITION BY jan_code, card_number ORDER BY sale_day) QUALIFY row_number() OVER w = 1
)
SELECT jan_code, count(*) AS trial_cards, count(wait) AS repeat_cards, count(wait) / count(*) AS repeat_rate,
       avg(wait) AS mean_days_to_repeat
FROM trials GROUP BY jan_code
