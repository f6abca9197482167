-- Members of each registration month with an entry in each month since, 0 included.
WITH u AS (
  SELECT u_id, date_trunc('month', registrationdate) AS cohort FROM users WHERE registrationdate IS NOT NULL
),
c AS (SELECT cohort, COUNT(*) AS cohort_size FROM u GROUP BY 1),
k AS (
  SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort,
           (SELECT date_trunc('month', MAX(addeddatetime)) FROM expense)) + 1)) AS months_since FROM c
),
a AS (
  SELECT cohort, date_diff('month', cohort, date_trunc('month', addeddatetime)) AS months_since,
         COUNT(DISTINCT u_id) AS active
  FROM u JOIN expense USING (u_id) GROUP BY 1, 2
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size,
       COALESCE(active, 0) AS active
FROM k LEFT JOIN a USING (cohort, months_since)
