WITH selling_days AS (
    SELECT jan_code, sum(quantity) AS units,
           2 * coalesce(sum(quantity) FILTER (unit_price < original_price), 0) > units AS on_offer,
           sum((original_price - unit_price) * quantity) FILTER (unit_price < original_price) AS saved
    FROM sold_lines
    WHERE quantity > 0 AND jan_code IS NOT NULL AND store_code IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY jan_code, store_code, sale_day
)
SELECT jan_code, count(*) FILTER (on_offer) AS offer_days,
       count(*) FILTER (NOT on_offer) AS regular_days,
       sum(saved) FILTER (on_offer)::BIGINT AS markdown,
       avg(units) FILTER (on_offer) AS offer_units,
       avg(units) FILTER (NOT on_offer) AS regular_units,
       offer_units / regular_units AS lift
FROM selling_days GROUP BY jan_code HAVING offer_days > 0
