-- The merged summaries as they stood after each load, which is named by as_of.
WITH arrived AS (
    SELECT as_of, t.* FROM typed_summaries t
    JOIN (SELECT DISTINCT loaded_at AS as_of FROM raw_daily_summaries) ON loaded_at <= as_of
), first_loads AS (
    SELECT _id, loaded_at AS first_load, max(updated_at) IS NULL AS frozen
    FROM typed_summaries GROUP BY _id, loaded_at
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY _id)
)
SELECT a.* FROM arrived a JOIN first_loads USING (_id)
WHERE NOT frozen OR loaded_at = first_load
QUALIFY row_number() OVER (
    PARTITION BY as_of, _id ORDER BY updated_at DESC NULLS LAST, loaded_at) = 1
UNION ALL
SELECT * FROM arrived WHERE _id IS NULL
