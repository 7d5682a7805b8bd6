SELECT department_code, gender,
       CASE WHEN birth_year BETWEEN 1907 AND 2026 THEN (2026 - birth_year) // 10 * 10 END::INT AS age_band,
       count(*) AS line_count, count(DISTINCT card_number) AS buyer_count,
       coalesce(sum(amount), 0)::BIGINT AS sales
FROM sold_lines JOIN card_holders USING (card_number) GROUP BY ALL
