-- user_return_cohorts: reference result in DuckDB SQL over the raw tables.
WITH firsts AS (SELECT version, client_id, MIN(visit_date) AS cohort_date FROM visit_log GROUP BY ALL),
sizes AS (SELECT version, cohort_date, COUNT(*) AS cohort_users FROM firsts GROUP BY ALL),
active AS (
    SELECT version, cohort_date, CAST(date_diff('day', cohort_date, visit_date) AS INTEGER) AS days_later,
           COUNT(DISTINCT client_id) AS users
    FROM visit_log JOIN firsts USING (version, client_id) GROUP BY ALL
)
SELECT version, cohort_date, days_later, users, cohort_users, users / cohort_users * 100 AS return_rate
FROM active JOIN sizes USING (version, cohort_date)
