-- Job titles whose set of departments changes from one snapshot of theirs to the next.
WITH r AS (
  SELECT snapshot_date, lower(rtrim(position_desc)) AS position_key, lower(rtrim(department_desc)) AS dept
  FROM hr_staged_rows
  WHERE position_desc IS NOT NULL AND lower(rtrim(position_desc)) <> 'accountant i'
), per AS (
  SELECT position_key, snapshot_date, coalesce(list_sort(list_distinct(list(dept) FILTER (WHERE dept IS NOT NULL))), []) AS departments
  FROM r GROUP BY position_key, snapshot_date
), w AS (
  SELECT position_key, snapshot_date, departments,
         lag(snapshot_date) OVER (PARTITION BY position_key ORDER BY snapshot_date) AS previous_date,
         lag(departments) OVER (PARTITION BY position_key ORDER BY snapshot_date) AS previous_departments
  FROM per
)
SELECT position_key, snapshot_date, previous_date, previous_departments, departments
FROM w WHERE previous_date IS NOT NULL AND departments IS DISTINCT FROM previous_departments
