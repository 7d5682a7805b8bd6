WITH levels AS (
    SELECT [department_code, category_code, subcategory_code][:depth] AS codes, count(*) AS line_count,
           count(DISTINCT card_number) AS buyer_count, coalesce(sum(amount), 0)::BIGINT AS sales,
           coalesce(sum(discount_amount), 0)::BIGINT AS discount
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM sold_lines) GROUP BY ALL
)
SELECT len(c.codes)::INT AS depth, c.codes[1] AS department_code, c.codes[2] AS category_code,
       c.codes[3] AS subcategory_code, c.* EXCLUDE (codes), c.sales / nullif(p.sales, 0) AS parent_share
FROM levels c LEFT JOIN levels p ON len(c.codes) > 0 AND p.codes IS NOT DISTINCT FROM c.codes[:-2]
