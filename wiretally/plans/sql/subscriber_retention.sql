WITH active AS (
    SELECT DISTINCT radius_user_name, usage_date
    FROM records
    WHERE start_time IS NOT NULL AND radius_user_name IS NOT NULL
),
cohorts AS (
    SELECT
        radius_user_name,
        min(usage_date) AS cohort_date,
        count(*) OVER (PARTITION BY min(usage_date)) AS cohort_size
    FROM active
    GROUP BY radius_user_name
)
SELECT
    cohort_date,
    (usage_date - cohort_date)::INTEGER AS days_later,
    cohort_size,
    count(*) AS active_subscribers,
    count(*) / cohort_size * 100 AS retained_percent
FROM active JOIN cohorts USING (radius_user_name)
GROUP BY cohort_date, days_later, cohort_size
