WITH visits AS (
    SELECT client_ip, day, min(day) OVER (PARTITION BY client_ip) AS cohort_date
    FROM sales WHERE client_ip <> '0.0.0.0' AND day IS NOT NULL
), cohorts AS (
    SELECT cohort_date, count(DISTINCT client_ip) AS members FROM visits GROUP BY cohort_date
)
SELECT cohort_date, (day - cohort_date)::INT AS days_later, count(DISTINCT client_ip) AS active,
       active / members AS retention
FROM visits JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day, members
