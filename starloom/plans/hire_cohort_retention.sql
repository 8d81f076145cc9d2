-- Per hiring year: hires, leavers within 60 and 365 days, still employed, unknown, bad hires.
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year,
       count(DISTINCT emp_id) AS hired,
       count(DISTINCT CASE WHEN retention_days BETWEEN 0 AND 59 THEN emp_id END) AS left_within_60,
       count(DISTINCT CASE WHEN retention_days BETWEEN 0 AND 365 THEN emp_id END) AS left_within_365,
       count(DISTINCT CASE WHEN termination_date = DATE '1900-01-01' THEN emp_id END) AS still_employed,
       count(DISTINCT CASE WHEN termination_date IS NULL THEN emp_id END) AS unknown,
       count(DISTINCT CASE WHEN retention_days < 60 AND situation_id = 4 THEN emp_id END) AS bad_hires
FROM wh_employee
WHERE hire_date IS NOT NULL
GROUP BY year(hire_date)
