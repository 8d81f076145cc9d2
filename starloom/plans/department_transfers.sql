-- People who changed department between consecutive staged snapshots, per pair of departments.
WITH p AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM hr_staged_rows)
), r AS (
  SELECT snapshot_date,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$')
              THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         nullif(lower(rtrim(department_desc)), '') AS dept
  FROM hr_staged_rows
), per AS (
  SELECT snapshot_date, emp, any_value(dept) AS dept
  FROM r WHERE emp IS NOT NULL GROUP BY snapshot_date, emp
  HAVING count(*) = 1 AND any_value(dept) IS NOT NULL
)
SELECT c.snapshot_date, p.prev_date AS previous_date, o.dept AS from_department, c.dept AS to_department,
       count(DISTINCT c.emp) AS employees
FROM per c
JOIN p ON p.snapshot_date = c.snapshot_date
JOIN per o ON o.snapshot_date = p.prev_date AND o.emp = c.emp
WHERE c.dept <> o.dept
GROUP BY ALL
