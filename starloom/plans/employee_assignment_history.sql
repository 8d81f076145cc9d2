-- Assignments of every employee over all snapshots, looked up date by date.
WITH r AS (
  SELECT snapshot_date,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id,
         nullif(lower(rtrim(position_desc, ' ')), '') AS position_key,
         nullif(lower(rtrim(department_desc, ' ')), '') AS department_key,
         nullif(lower(rtrim(shift_desc, ' ')), '') AS shift_key,
         nullif(lower(rtrim(contract_type_desc, ' ')), '') AS contract_type_key,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$')
              THEN TRY_CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id
  FROM hr_staged_rows
), listed AS (
  SELECT emp_id, snapshot_date, count(*) AS n,
         any_value({'p': position_key, 'd': department_key, 's': shift_key, 'c': contract_type_key, 'i': situation_id}) AS v
  FROM r WHERE emp_id IS NOT NULL GROUP BY emp_id, snapshot_date
), every_date AS (
  SELECT e.emp_id, d.snapshot_date, l.v, l.n IS NOT NULL AS here,
         row_number() OVER w AS place, lead(d.snapshot_date) OVER w AS next_date
  FROM (SELECT DISTINCT emp_id FROM listed) e CROSS JOIN (SELECT DISTINCT snapshot_date FROM hr_staged_rows) d
  LEFT JOIN listed l ON l.emp_id = e.emp_id AND l.snapshot_date = d.snapshot_date
  WHERE l.n IS NULL OR l.n = 1
  WINDOW w AS (PARTITION BY e.emp_id ORDER BY d.snapshot_date)
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY emp_id, v ORDER BY place) AS run
  FROM every_date WHERE here
)
SELECT emp_id, min(snapshot_date) AS valid_from, CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS valid_to,
       v.p AS position_key, v.d AS department_key, v.s AS shift_key, v.c AS contract_type_key, v.i AS situation_id
FROM runs GROUP BY emp_id, v, run
