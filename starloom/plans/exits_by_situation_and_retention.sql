-- Leavers per situation and retention group with their mean retention.
WITH f AS (
  SELECT DISTINCT * FROM wh_employee
  WHERE termination_date IS NOT NULL AND termination_date <> DATE '1900-01-01'
)
SELECT situation_id,
       CASE
         WHEN retention_days < 60 THEN 'Less than 60 days'
         WHEN retention_days BETWEEN 60 AND 365 THEN 'Between 60 and 365 days'
         WHEN retention_days > 365 THEN 'Greater than 365 days'
       END AS retention_days_group,
       count(DISTINCT emp_id) AS leavers,
       avg(retention_days) AS mean_retention_days
FROM f
GROUP BY ALL
