-- Employees whose dates cannot all be true, one row per emp_id and issue.
WITH issues AS (
  SELECT emp_id, 'born_after_hire' AS issue, birth_date, hire_date, termination_date
  FROM wh_employee WHERE birth_date > hire_date
  UNION ALL
  SELECT emp_id, 'hired_under_15', birth_date, hire_date, termination_date
  FROM wh_employee
  WHERE birth_date <= hire_date AND floor(datediff('day', birth_date, hire_date) / 365.25) < 15
  UNION ALL
  SELECT emp_id, 'left_before_hire', birth_date, hire_date, termination_date
  FROM wh_employee
  WHERE termination_date IS NOT NULL AND termination_date <> DATE '1900-01-01' AND termination_date < hire_date
  UNION ALL
  SELECT emp_id, 'hired_after_as_of', birth_date, hire_date, termination_date
  FROM wh_employee WHERE hire_date > DATE '2022-11-18'
)
SELECT emp_id, issue, min(birth_date) AS birth_date, min(hire_date) AS hire_date,
       min(termination_date) AS termination_date
FROM issues GROUP BY emp_id, issue
