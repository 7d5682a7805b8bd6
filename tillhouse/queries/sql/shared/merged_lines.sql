-- A key whose first load has no update time keeps that row. Any other ends at its greatest update
-- time, in the first load that brought it.
WITH first_loads AS (
    SELECT _id_str, loaded_at AS first_load, max(updated_at) IS NULL AS frozen
    FROM typed_lines GROUP BY _id_str, loaded_at
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY _id_str)
)
SELECT t.* FROM typed_lines t JOIN first_loads USING (_id_str)
WHERE NOT frozen OR loaded_at = first_load
QUALIFY row_number() OVER (PARTITION BY _id_str ORDER BY updated_at DESC NULLS LAST, loaded_at) = 1
UNION ALL
SELECT * FROM typed_lines WHERE _id_str IS NULL
