-- Per snapshot and department: distinct people still employed, listed as left, and unknown.
WITH r AS (
  SELECT snapshot_date,
         nullif(lower(rtrim(department_desc)), '') AS department_key,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$')
              THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         CASE
           WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01'
           WHEN regexp_matches(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$')
             THEN CAST(try_strptime(
                    regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 3) || '-' ||
                    lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(termination_date, '^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *$', 1), 2, '0'),
                    '%Y-%m-%d') AS DATE)
         END AS term
  FROM hr_staged_rows
)
SELECT snapshot_date, department_key,
       count(DISTINCT CASE WHEN term = DATE '1900-01-01' THEN emp END) AS active,
       count(DISTINCT CASE WHEN term IS NOT NULL AND term <> DATE '1900-01-01' THEN emp END) AS leavers,
       count(DISTINCT CASE WHEN term IS NULL THEN emp END) AS unknown
FROM r
GROUP BY snapshot_date, department_key
