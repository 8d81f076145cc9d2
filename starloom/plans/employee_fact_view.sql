-- The published fact with its four computed columns, as of 2022-11-18.
SELECT e.*,
       CAST(floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) AS INTEGER) AS age,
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
FROM wh_employee e
