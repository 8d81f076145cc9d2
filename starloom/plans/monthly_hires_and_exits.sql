-- Per staged snapshot: hires and exits since the previous one, headcount and exit rate.
WITH p AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM hr_staged_rows)
), r AS (
  SELECT s.snapshot_date, p.prev_date,
         CASE WHEN regexp_matches(s.emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(s.emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         CASE WHEN regexp_matches(s.hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire,
         CASE WHEN regexp_matches(s.termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS term
  FROM hr_staged_rows s JOIN p ON p.snapshot_date = s.snapshot_date
), per AS (
  SELECT snapshot_date, any_value(prev_date) AS prev_date,
         count(DISTINCT CASE WHEN hire > prev_date AND hire <= snapshot_date THEN emp END) AS hires,
         count(DISTINCT CASE WHEN term > prev_date AND term <= snapshot_date THEN emp END) AS exits,
         count(DISTINCT CASE WHEN term = DATE '1900-01-01' THEN emp END) AS headcount
  FROM r GROUP BY snapshot_date
)
SELECT a.snapshot_date, a.prev_date AS previous_date, a.hires, a.exits, a.headcount,
       coalesce(b.headcount, 0) AS previous_headcount,
       CASE WHEN b.headcount > 0 THEN a.exits / b.headcount END AS exit_rate
FROM per a LEFT JOIN per b ON b.snapshot_date = a.prev_date
WHERE a.prev_date IS NOT NULL
