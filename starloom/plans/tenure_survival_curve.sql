-- Product-limit estimate of tenure per department; people at risk are counted anew for every exit day.
WITH r AS (
  SELECT snapshot_date,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         nullif(lower(rtrim(department_desc, ' ')), '') AS department_key,
         CASE WHEN regexp_matches(hire_date, '^\s*$') THEN DATE '1900-01-01'
              ELSE CAST(try_strptime(trim(translate(hire_date, '.-', '//')), '%d/%m/%Y') AS DATE) END AS hired,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01'
              ELSE CAST(try_strptime(trim(translate(termination_date, '.-', '//')), '%d/%m/%Y') AS DATE) END AS gone
  FROM hr_staged_rows
), once AS (
  SELECT emp, snapshot_date AS seen, any_value({'d': department_key, 'h': hired, 'g': gone}) AS v
  FROM r WHERE emp IS NOT NULL GROUP BY emp, snapshot_date HAVING count(*) = 1
), latest AS (
  SELECT * FROM once QUALIFY row_number() OVER (PARTITION BY emp ORDER BY seen DESC) = 1
), spans AS (
  SELECT v.d AS department_key, v.h AS hired,
         greatest(v.h, (SELECT min(snapshot_date) FROM hr_staged_rows)) AS start,
         coalesce(v.g <> DATE '1900-01-01' AND v.g <= seen, false) AS exited,
         CASE WHEN v.g <> DATE '1900-01-01' AND v.g <= seen THEN v.g ELSE seen END AS finish
  FROM latest WHERE v.h IS NOT NULL
), people AS (
  SELECT department_key, exited, start - hired AS first_day, finish - hired AS last_day FROM spans WHERE finish >= start
), days AS (
  SELECT department_key, last_day AS tenure_days, count(*) AS exits FROM people WHERE exited GROUP BY ALL
), curve AS (
  SELECT d.department_key, d.tenure_days, count(*) AS at_risk, any_value(d.exits) AS exits
  FROM days d JOIN people p ON p.department_key IS NOT DISTINCT FROM d.department_key
   AND d.tenure_days BETWEEN p.first_day AND p.last_day
  GROUP BY d.department_key, d.tenure_days
)
SELECT department_key, CAST(tenure_days AS INT) AS tenure_days, at_risk, exits,
       product(1 - exits / at_risk) OVER (PARTITION BY department_key ORDER BY tenure_days) AS survival
FROM curve
