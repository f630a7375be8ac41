WITH sessions AS (
    SELECT *, date_trunc('month', min(started) OVER (PARTITION BY visitor)) AS cohort FROM {flat_sessions}
), cohorts AS (
    SELECT cohort, count(DISTINCT visitor) AS size FROM sessions GROUP BY cohort
)
SELECT strftime(cohort, '%Y%m') AS cohort_month, date_diff('month', cohort, started)::INT AS month_offset,
       count(DISTINCT visitor) AS visitors, count(DISTINCT visitor) FILTER (transactions >= 1) AS buyers,
       count(DISTINCT visitor) / min(size) AS retention, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM sessions JOIN cohorts USING (cohort)
GROUP BY 1, 2
