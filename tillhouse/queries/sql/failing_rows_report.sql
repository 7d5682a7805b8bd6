SELECT table_name, row_key, column_name, IF(value IS NULL, 'not_null', 'accepted_values') AS assertion,
       value AS bad_value, load_date
FROM asserted_values
WHERE IF(column_name = 'member_rank', value NOT IN ('REGULAR', 'SILVER', 'GOLD', 'PLATINUM'), value IS NULL)
