WITH weekly AS (
    SELECT jan_code, date_trunc('week', sale_day), sum(quantity) AS units, sum(amount) AS sales
    FROM sold_lines WHERE jan_code IS NOT NULL AND amount IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY ALL HAVING units > 0 AND sales > 0
)
SELECT jan_code, count(*) AS weeks, regr_slope(ln(units), ln(sales / units)) AS elasticity,
       regr_intercept(ln(units), ln(sales / units)) AS intercept
FROM weekly GROUP BY jan_code HAVING count(*) >= 8 AND count(DISTINCT sales // units) > 1
