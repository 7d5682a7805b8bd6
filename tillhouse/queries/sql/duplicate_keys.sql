SELECT table_name, loaded_at, row_key, count(*) AS copies,
       count(DISTINCT updated_at) + bool_or(updated_at IS NULL)::INT AS versions
FROM keyed_documents WHERE row_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
