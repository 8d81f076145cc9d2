-- Distinct employees and bad hires per department and retention group.
WITH v AS (
  SELECT emp_id, department_id,
         CASE
           WHEN termination_date = DATE '1900-01-01' THEN 'Still Employeed'
           WHEN retention_days < 60 THEN 'Less than 60 days'
           WHEN retention_days BETWEEN 60 AND 365 THEN 'Between 60 and 365 days'
           WHEN retention_days > 365 THEN 'Greater than 365 days'
         END AS retention_days_group,
         CASE WHEN retention_days < 60 AND situation_id = 4 THEN 1 ELSE 0 END AS bad_hiring
  FROM wh_employee
), d AS (
  SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'department'
)
SELECT v.department_id, d.member_desc AS department_desc, v.retention_days_group,
       count(DISTINCT v.emp_id) AS employees,
       count(DISTINCT CASE WHEN v.bad_hiring = 1 THEN v.emp_id END) AS bad_hires
FROM v LEFT JOIN d ON d.member_id = v.department_id
GROUP BY v.department_id, d.member_desc, v.retention_days_group
