-- The published fact, with computed columns, after loading the delivered 2022-11-18 snapshot:
-- its accepted rows when no file is over the reject budget and every check passes, else the previous fact.
WITH lines AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS text
  FROM hr_feed_lines WHERE snapshot_date = DATE '2022-11-18'
), classified AS (
  SELECT source_file, line_no, string_split(text, chr(9)) AS f,
         CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
              WHEN len(string_split(text, chr(9))) <> 18 THEN 'reject'
              WHEN list_max(list_transform(string_split(text, chr(9)), lambda x: length(x))) > 1000 THEN 'reject'
              ELSE 'data' END AS kind
  FROM lines
), s AS (
  SELECT source_file, nullif(f[1], '') AS emp_id, nullif(f[2], '') AS employee_name, nullif(f[3], '') AS sex, nullif(f[4], '') AS hire_date, nullif(f[5], '') AS position_id, nullif(f[6], '') AS position_desc, nullif(f[7], '') AS department_desc, nullif(f[8], '') AS shift_desc, nullif(f[9], '') AS contract_type_desc, nullif(f[10], '') AS marital_status_desc, nullif(f[11], '') AS birth_date, nullif(f[12], '') AS citizenship_desc, nullif(f[13], '') AS race_desc, nullif(f[14], '') AS salary, nullif(f[15], '') AS termination_date, nullif(f[16], '') AS situation_id, nullif(f[17], '') AS situation_desc, nullif(f[18], '') AS termination_reason FROM classified WHERE kind = 'data'
), title_depts AS (
  SELECT lower(rtrim(position_desc)) AS title,
         CASE WHEN lower(rtrim(position_desc)) = 'accountant i' AND nullif(lower(rtrim(department_desc)), '') IS NOT NULL
              THEN 'accountant i' ELSE nullif(lower(rtrim(department_desc)), '') END AS dept
  FROM s WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL
), bad_titles AS (
  SELECT title FROM title_depts GROUP BY title
  HAVING count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END) <> 1 OR max(dept) IS NULL
), k_marital_status AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'marital_status')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(marital_status_desc)) AS k FROM s WHERE nullif(lower(rtrim(marital_status_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'marital_status' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), k_position AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'position')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(position_desc)) AS k FROM s WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'position' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), k_department AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'department')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(department_desc)) AS k FROM s WHERE nullif(lower(rtrim(department_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'department' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), k_shift AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'shift')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(shift_desc)) AS k FROM s WHERE nullif(lower(rtrim(shift_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'shift' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), k_citizenship AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'citizenship')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(citizenship_desc)) AS k FROM s WHERE nullif(lower(rtrim(citizenship_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'citizenship' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), k_contract_type AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'contract_type')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(contract_type_desc)) AS k FROM s WHERE nullif(lower(rtrim(contract_type_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'contract_type' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), k_race AS (
  SELECT inc.k, coalesce(cur.member_id, CAST(
           (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'race')
           + row_number() OVER (PARTITION BY cur.member_id IS NULL ORDER BY inc.k) AS SMALLINT)) AS member_id
  FROM (SELECT DISTINCT lower(rtrim(race_desc)) AS k FROM s WHERE nullif(lower(rtrim(race_desc)), '') IS NOT NULL) inc
  LEFT JOIN (SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
             FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
             WHERE dimension = 'race' AND member_desc IS NOT NULL GROUP BY 1) cur USING (k)
), src AS (
  SELECT CASE WHEN regexp_matches(s.emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(s.emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp_id,
         s.employee_name AS name, s.sex,
         CASE WHEN regexp_matches(s.birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS birth_date,
         k_marital_status.member_id AS marital_status_id, k_position.member_id AS position_id,
         k_department.member_id AS department_id, k_shift.member_id AS shift_id,
         k_citizenship.member_id AS citizenship_id, k_contract_type.member_id AS contract_type_id,
         k_race.member_id AS race_id,
         CASE WHEN replace(replace(s.salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(s.salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(s.salary, ' ', ''), ',', '.') AS DOUBLE) END AS salary,
         CASE WHEN regexp_matches(s.hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS hire_date,
         CASE WHEN regexp_matches(s.termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS termination_date,
         CASE WHEN regexp_matches(s.situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(s.situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(s.situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS situation_id,
         s.termination_reason,
         CAST(datediff('day', CASE WHEN regexp_matches(s.hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(s.termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS retention_days
  FROM s
  LEFT JOIN k_marital_status ON k_marital_status.k = nullif(lower(rtrim(s.marital_status_desc)), '')
  LEFT JOIN k_position ON k_position.k = nullif(lower(rtrim(s.position_desc)), '') AND NOT EXISTS (SELECT 1 FROM bad_titles)
  LEFT JOIN k_department ON k_department.k = nullif(lower(rtrim(s.department_desc)), '')
  LEFT JOIN k_shift ON k_shift.k = nullif(lower(rtrim(s.shift_desc)), '')
  LEFT JOIN k_citizenship ON k_citizenship.k = nullif(lower(rtrim(s.citizenship_desc)), '')
  LEFT JOIN k_contract_type ON k_contract_type.k = nullif(lower(rtrim(s.contract_type_desc)), '')
  LEFT JOIN k_race ON k_race.k = nullif(lower(rtrim(s.race_desc)), '')
), sit AS (
  SELECT CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS id, lower(rtrim(situation_desc)) AS k FROM s
), dept_kept AS (
  SELECT min(member_id) AS member_id
  FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
  WHERE dimension = 'department' AND member_desc IS NOT NULL
    AND lower(rtrim(member_desc)) IN (SELECT nullif(lower(rtrim(department_desc)), '') FROM s)
  GROUP BY lower(rtrim(member_desc))
), problems AS (
  SELECT count(*) AS n FROM s WHERE (s.emp_id IS NOT NULL AND (CASE WHEN regexp_matches(s.emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(s.emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END) IS NULL) OR (s.hire_date IS NOT NULL AND (CASE WHEN regexp_matches(s.hire_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.hire_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) OR (s.birth_date IS NOT NULL AND (CASE WHEN regexp_matches(s.birth_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.birth_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) OR (s.termination_date IS NOT NULL AND (CASE WHEN regexp_matches(s.termination_date, '^\s*$') THEN DATE '1900-01-01' WHEN regexp_matches(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$') THEN CAST(try_strptime(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' || lpad(regexp_extract(s.termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'), '%Y-%m-%d') AS DATE) END) IS NULL) OR (s.salary IS NOT NULL AND (CASE WHEN replace(replace(s.salary, ' ', ''), ',', '.') = '' THEN 0.0 WHEN regexp_matches(replace(replace(s.salary, ' ', ''), ',', '.'), '^[0-9]+(\.[0-9]+)?$') THEN CAST(replace(replace(s.salary, ' ', ''), ',', '.') AS DOUBLE) END) IS NULL) OR (s.situation_id IS NOT NULL AND (CASE WHEN regexp_matches(s.situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(s.situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(s.situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END) IS NULL)
  UNION ALL SELECT count(*) FROM s WHERE (CASE WHEN regexp_matches(s.emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(s.emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_matches(s.situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(s.situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(s.situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END) IS NULL OR (s.marital_status_desc IS NULL OR trim(s.marital_status_desc) = '') OR (s.position_desc IS NULL OR trim(s.position_desc) = '') OR (s.department_desc IS NULL OR trim(s.department_desc) = '') OR (s.shift_desc IS NULL OR trim(s.shift_desc) = '') OR (s.citizenship_desc IS NULL OR trim(s.citizenship_desc) = '') OR (s.contract_type_desc IS NULL OR trim(s.contract_type_desc) = '') OR (s.race_desc IS NULL OR trim(s.race_desc) = '')
  UNION ALL SELECT count(*) FROM s WHERE (s.department_desc IS NULL OR trim(s.department_desc) = '') AND NOT (s.position_desc IS NULL OR trim(s.position_desc) = '')
  UNION ALL SELECT count(*) FROM s WHERE length(rtrim(s.employee_name)) > 50 OR length(rtrim(s.sex)) > 1 OR length(rtrim(s.position_desc)) > 50 OR length(rtrim(s.department_desc)) > 50 OR length(rtrim(s.shift_desc)) > 15 OR length(rtrim(s.contract_type_desc)) > 50 OR length(rtrim(s.marital_status_desc)) > 15 OR length(rtrim(s.citizenship_desc)) > 50 OR length(rtrim(s.race_desc)) > 50 OR length(rtrim(s.situation_desc)) > 50 OR length(rtrim(s.termination_reason)) > 1000 OR (CASE WHEN regexp_matches(s.emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(s.emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END) > 2147483647
  UNION ALL SELECT count(*) FROM (SELECT emp_id FROM src WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) > 1)
  UNION ALL SELECT count(*) FROM (SELECT title FROM title_depts GROUP BY title
                                  HAVING count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END) > 1)
  UNION ALL SELECT count(*) FROM (SELECT id FROM sit WHERE id IS NOT NULL GROUP BY id
                                  HAVING count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) > 1)
  UNION ALL SELECT count(*) FROM title_depts
            WHERE title = 'accountant i' AND dept IS NOT NULL AND 1 NOT IN (SELECT member_id FROM dept_kept)
  UNION ALL SELECT CASE WHEN (SELECT count(*) FROM s) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT count(*) FROM (SELECT source_file FROM classified WHERE kind = 'reject'
                                  GROUP BY source_file HAVING count(*) > 10)
), ok AS (
  SELECT sum(n) = 0 AS passes FROM problems
), published AS (
  SELECT emp_id, name, sex, birth_date, marital_status_id, position_id, department_id, shift_id, citizenship_id, contract_type_id, race_id, salary, hire_date, termination_date, situation_id, termination_reason, retention_days FROM src WHERE (SELECT passes FROM ok)
  UNION ALL
  SELECT emp_id, name, sex, birth_date, marital_status_id, position_id, department_id, shift_id, citizenship_id, contract_type_id, race_id, salary, hire_date, termination_date, situation_id, termination_reason, retention_days FROM wh_employee WHERE NOT (SELECT passes FROM ok)
)
SELECT *,
       CAST(floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) AS INTEGER) AS age,
       CASE
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 15 AND 19 THEN '15-19'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 20 AND 29 THEN '20-29'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 30 AND 39 THEN '30-39'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 40 AND 49 THEN '40-49'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 50 AND 59 THEN '50-59'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 60 AND 69 THEN '60-69'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) BETWEEN 70 AND 79 THEN '70-79'
         WHEN floor(datediff('day', birth_date, DATE '2022-11-18') / 365.25) >= 80 THEN '>80'
         ELSE 'Not Informed'
       END AS age_group,
       CASE
         WHEN termination_date = DATE '1900-01-01' THEN 'Still Employeed'
         WHEN retention_days < 60 THEN 'Less than 60 days'
         WHEN retention_days BETWEEN 60 AND 365 THEN 'Between 60 and 365 days'
         WHEN retention_days > 365 THEN 'Greater than 365 days'
       END AS retention_days_group,
       CASE WHEN retention_days < 60 AND situation_id = 4 THEN 1 ELSE 0 END AS bad_hiring
FROM published
