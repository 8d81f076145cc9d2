-- Published fact rows whose employee the 2021-01-01 staged snapshot still lists.
SELECT * FROM wh_employee e
WHERE e.emp_id IN (
  SELECT CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)
  FROM hr_staged_rows
  WHERE snapshot_date = DATE '2021-01-01' AND regexp_matches(emp_id, '^ *([0-9]{1,18}) *$')
)
