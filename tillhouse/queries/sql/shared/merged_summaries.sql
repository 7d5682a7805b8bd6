-- A key whose first load has no update time keeps that row. Any other ends at its greatest update
-- time, in the first load that brought it.
WITH first_loads AS (
    SELECT _id, loaded_at AS first_load, max(updated_at) IS NULL AS frozen
    FROM typed_summaries GROUP BY _id, loaded_at
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY _id)
)
SELECT t.* FROM typed_summaries t JOIN first_loads USING (_id)
WHERE NOT frozen OR loaded_at = first_load
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updated_at DESC NULLS LAST, loaded_at) = 1
UNION ALL
SELECT * FROM typed_summaries WHERE _id IS NULL
