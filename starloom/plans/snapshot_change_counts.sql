-- Per consecutive pair of staged snapshots: employees joined, left, changed, unchanged, in conflict.
WITH r AS (
  SELECT snapshot_date, CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         employee_name AS employee_name,
         sex AS sex,
         termination_reason AS termination_reason,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date,
         CASE WHEN regexp_matches(birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date,
         CASE WHEN replace(replace(salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id,
         lower(rtrim(marital_status_desc)) AS marital_status_desc,
         lower(rtrim(position_desc)) AS position_desc,
         lower(rtrim(department_desc)) AS department_desc,
         lower(rtrim(shift_desc)) AS shift_desc,
         lower(rtrim(citizenship_desc)) AS citizenship_desc,
         lower(rtrim(contract_type_desc)) AS contract_type_desc,
         lower(rtrim(race_desc)) AS race_desc
  FROM hr_staged_rows
), n AS (
  SELECT snapshot_date, emp, count(*) AS n FROM r WHERE emp IS NOT NULL GROUP BY ALL
), one AS (
  SELECT r.* FROM r JOIN n USING (snapshot_date, emp) WHERE n.n = 1
), p AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM hr_staged_rows)
), ids AS (
  SELECT p.snapshot_date, p.prev_date, n.emp FROM p JOIN n ON n.snapshot_date IN (p.snapshot_date, p.prev_date)
  WHERE p.prev_date IS NOT NULL
  GROUP BY ALL
), k AS (
  SELECT i.snapshot_date, i.prev_date, i.emp,
         CASE
           WHEN coalesce(nc.n, 0) > 1 OR coalesce(np.n, 0) > 1 THEN 'conflicts'
           WHEN np.n IS NULL THEN 'inserted'
           WHEN nc.n IS NULL THEN 'deleted'
           WHEN EXISTS (SELECT 1 FROM one a, one b WHERE a.snapshot_date = i.snapshot_date AND a.emp = i.emp
                          AND b.snapshot_date = i.prev_date AND b.emp = i.emp AND (a.employee_name IS DISTINCT FROM b.employee_name OR a.sex IS DISTINCT FROM b.sex OR a.termination_reason IS DISTINCT FROM b.termination_reason OR a.hire_date IS DISTINCT FROM b.hire_date OR a.birth_date IS DISTINCT FROM b.birth_date OR a.termination_date IS DISTINCT FROM b.termination_date OR a.salary IS DISTINCT FROM b.salary OR a.situation_id IS DISTINCT FROM b.situation_id OR a.marital_status_desc IS DISTINCT FROM b.marital_status_desc OR a.position_desc IS DISTINCT FROM b.position_desc OR a.department_desc IS DISTINCT FROM b.department_desc OR a.shift_desc IS DISTINCT FROM b.shift_desc OR a.citizenship_desc IS DISTINCT FROM b.citizenship_desc OR a.contract_type_desc IS DISTINCT FROM b.contract_type_desc OR a.race_desc IS DISTINCT FROM b.race_desc)) THEN 'changed'
           ELSE 'unchanged'
         END AS kind
  FROM ids i
  LEFT JOIN n nc ON nc.snapshot_date = i.snapshot_date AND nc.emp = i.emp
  LEFT JOIN n np ON np.snapshot_date = i.prev_date AND np.emp = i.emp
)
SELECT p.prev_date, p.snapshot_date,
       count(*) FILTER (WHERE kind = 'inserted') AS inserted,
       count(*) FILTER (WHERE kind = 'deleted') AS deleted,
       count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE kind = 'conflicts') AS conflicts
FROM p LEFT JOIN k USING (snapshot_date, prev_date)
WHERE p.prev_date IS NOT NULL
GROUP BY p.prev_date, p.snapshot_date
