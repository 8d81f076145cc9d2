-- Every employee of the published fact and the 2021-01-01 snapshot, with what a merge does to it.
WITH s AS (
  SELECT * FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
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
), srcn AS (
  SELECT * FROM src WHERE emp_id IS NOT NULL
), sc AS (
  SELECT emp_id, count(*) AS source_rows FROM srcn GROUP BY emp_id
), s1 AS (
  SELECT srcn.* FROM srcn JOIN sc USING (emp_id) WHERE sc.source_rows = 1
), tc AS (
  SELECT t.emp_id, count(*) AS target_rows, bool_or(s1.emp_id IS NOT NULL AND (t.name IS DISTINCT FROM s1.name OR t.sex IS DISTINCT FROM s1.sex OR t.birth_date IS DISTINCT FROM s1.birth_date OR t.marital_status_id IS DISTINCT FROM s1.marital_status_id OR t.position_id IS DISTINCT FROM s1.position_id OR t.department_id IS DISTINCT FROM s1.department_id OR t.shift_id IS DISTINCT FROM s1.shift_id OR t.citizenship_id IS DISTINCT FROM s1.citizenship_id OR t.contract_type_id IS DISTINCT FROM s1.contract_type_id OR t.race_id IS DISTINCT FROM s1.race_id OR t.salary IS DISTINCT FROM s1.salary OR t.hire_date IS DISTINCT FROM s1.hire_date OR t.termination_date IS DISTINCT FROM s1.termination_date OR t.situation_id IS DISTINCT FROM s1.situation_id OR t.termination_reason IS DISTINCT FROM s1.termination_reason OR t.retention_days IS DISTINCT FROM s1.retention_days)) AS any_diff
  FROM wh_employee t LEFT JOIN s1 ON s1.emp_id = t.emp_id
  GROUP BY t.emp_id
)
SELECT coalesce(tc.emp_id, sc.emp_id) AS emp_id,
       coalesce(tc.target_rows, 0) AS target_rows,
       coalesce(sc.source_rows, 0) AS source_rows,
       CASE WHEN coalesce(sc.source_rows, 0) > 1 THEN 'conflict'
            WHEN tc.emp_id IS NULL THEN 'insert'
            WHEN sc.emp_id IS NULL THEN 'delete'
            WHEN tc.any_diff THEN 'update'
            ELSE 'unchanged' END AS action
FROM tc FULL OUTER JOIN sc ON sc.emp_id = tc.emp_id
