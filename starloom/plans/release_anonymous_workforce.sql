-- People whose shown details at least ten share; each round blanks one more detail of those not released yet.
WITH people AS (
    SELECT emp_id FROM (SELECT DISTINCT * FROM wh_employee) GROUP BY emp_id HAVING count(*) = 1
), labels AS (
    SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members
), r0 AS (
    SELECT *, count(*) OVER (PARTITION BY department_desc, age_group, sex, race_desc, marital_status_desc, citizenship_desc) AS n
    FROM (
        SELECT d.member_desc AS department_desc, e.sex, r.member_desc AS race_desc, m.member_desc AS marital_status_desc, c.member_desc AS citizenship_desc,
           CASE
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 15 AND 19 THEN '15-19'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 20 AND 29 THEN '20-29'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 30 AND 39 THEN '30-39'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 40 AND 49 THEN '40-49'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 50 AND 59 THEN '50-59'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 60 AND 69 THEN '60-69'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 70 AND 79 THEN '70-79'
             WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) >= 80 THEN '>80'
             ELSE 'Not Informed'
           END AS age_group,
           CASE
             WHEN termination_date = DATE '1900-01-01' THEN 'Still Employeed'
             WHEN retention_days < 60 THEN 'Less than 60 days'
             WHEN retention_days BETWEEN 60 AND 365 THEN 'Between 60 and 365 days'
             WHEN retention_days > 365 THEN 'Greater than 365 days'
           END AS retention_days_group,
           CASE WHEN retention_days < 60 AND situation_id = 4 THEN 1 ELSE 0 END AS bad_hiring
        FROM (SELECT DISTINCT * FROM wh_employee) e SEMI JOIN people USING (emp_id)
        LEFT JOIN labels d ON d.dimension = 'department' AND d.member_id = e.department_id
        LEFT JOIN labels r ON r.dimension = 'race' AND r.member_id = e.race_id
        LEFT JOIN labels m ON m.dimension = 'marital_status' AND m.member_id = e.marital_status_id
        LEFT JOIN labels c ON c.dimension = 'citizenship' AND c.member_id = e.citizenship_id
    )
), r1 AS (
    SELECT * REPLACE ('*' AS citizenship_desc, count(*) OVER (PARTITION BY department_desc, age_group, sex, race_desc, marital_status_desc) AS n) FROM r0 WHERE n < 10
), r2 AS (
    SELECT * REPLACE ('*' AS marital_status_desc, count(*) OVER (PARTITION BY department_desc, age_group, sex, race_desc) AS n) FROM r1 WHERE n < 10
), r3 AS (
    SELECT * REPLACE ('*' AS race_desc, count(*) OVER (PARTITION BY department_desc, age_group, sex) AS n) FROM r2 WHERE n < 10
), r4 AS (
    SELECT * REPLACE ('*' AS sex, count(*) OVER (PARTITION BY department_desc, age_group) AS n) FROM r3 WHERE n < 10
), r5 AS (
    SELECT * REPLACE ('*' AS age_group, count(*) OVER (PARTITION BY department_desc) AS n) FROM r4 WHERE n < 10
), r6 AS (
    SELECT * REPLACE ('*' AS department_desc, count(*) OVER () AS n) FROM r5 WHERE n < 10
)
SELECT department_desc, age_group, sex, race_desc, marital_status_desc, citizenship_desc, retention_days_group, bad_hiring
FROM (FROM r0 UNION ALL BY NAME FROM r1 UNION ALL BY NAME FROM r2 UNION ALL BY NAME FROM r3 UNION ALL BY NAME FROM r4 UNION ALL BY NAME FROM r5 UNION ALL BY NAME FROM r6) WHERE n >= 10
