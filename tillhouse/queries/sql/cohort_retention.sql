WITH cohorts AS (
    SELECT number AS member_id, min(ym) AS cohort_ym, count(*) OVER (PARTITION BY min(ym)) AS cohort_size
    FROM numbered_members WHERE is_current AND number IS NOT NULL AND ym IS NOT NULL GROUP BY number
)
SELECT cohort_ym, date_diff('month', strptime(cohort_ym, '%Y%m'), day)::INT AS months_since, cohort_size,
       count(DISTINCT member_id) AS active_members, count(DISTINCT member_id) / cohort_size AS retention
FROM cohorts JOIN purchase_dates USING (member_id) WHERE months_since >= 0
GROUP BY cohort_ym, months_since, cohort_size
