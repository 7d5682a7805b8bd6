WITH spends AS (
    SELECT ym, card_number, sum(amount) AS spend FROM sold_lines
    WHERE ym IS NOT NULL AND card_number IS NOT NULL GROUP BY ALL HAVING spend > 0
), placed AS (
    SELECT *, sum(spend) OVER (PARTITION BY ym) AS whole,
           1 + 10 * (row_number() OVER (PARTITION BY ym ORDER BY spend DESC, card_number) - 1)
               // count(*) OVER (PARTITION BY ym) AS decile
    FROM spends
)
SELECT ym, decile::INT AS decile, count(*) AS cards, sum(spend)::BIGINT AS sales,
       min(spend)::BIGINT AS least_spend, sum(spend) / max(whole) AS sales_share
FROM placed GROUP BY ym, decile
