-- Twelve months ahead by average rates: every pair of departments has a rate, most of them 0. '' stands for no department.
WITH RECURSIVE r AS (
  SELECT snapshot_date AS d,
         CASE WHEN regexp_matches(emp_id, '^ *([0-9]{1,18}) *$') THEN CAST(regexp_extract(emp_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) END AS emp,
         coalesce(lower(rtrim(department_desc, ' ')), '') AS dept,
         CASE WHEN regexp_matches(termination_date, '^\s*$') THEN DATE '1900-01-01'
              ELSE CAST(try_strptime(trim(translate(termination_date, '.-', '//')), '%d/%m/%Y') AS DATE) END AS gone
  FROM hr_staged_rows
), months AS (
  SELECT d, next_d FROM (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM r)) WHERE next_d IS NOT NULL
), several AS (
  SELECT d, emp FROM r WHERE emp IS NOT NULL GROUP BY d, emp HAVING count(*) > 1
), staff AS (
  SELECT d, emp, dept FROM r
  WHERE emp IS NOT NULL AND (gone IS NULL OR gone = DATE '1900-01-01' OR gone > d) AND (d, emp) NOT IN (SELECT (d, emp) FROM several)
), moves AS (
  SELECT s.dept AS a, e.dept AS b, count(*) AS people
  FROM months m JOIN staff s ON s.d = m.d LEFT JOIN staff e ON e.d = m.next_d AND e.emp = s.emp
  WHERE NOT EXISTS (SELECT 1 FROM several x WHERE x.d = m.next_d AND x.emp = s.emp) GROUP BY ALL
), joins AS (
  SELECT e.dept AS b, count(*) / (SELECT count(*) FROM months) AS joins
  FROM months m JOIN staff e ON e.d = m.next_d
  WHERE NOT EXISTS (SELECT 1 FROM several x WHERE x.d = m.d AND x.emp = e.emp)
    AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.d = m.d AND s.emp = e.emp) GROUP BY e.dept
), starts AS (
  SELECT a, sum(people) AS n, coalesce(sum(people) FILTER (b IS NULL), 0) AS gone FROM moves GROUP BY a
), depts AS (SELECT dept, count(*) FILTER (d = (SELECT max(d) FROM r)) AS now FROM staff GROUP BY dept),
rates AS (
  SELECT x.dept AS a, y.dept AS b, coalesce(j.joins, 0) AS joins,
         CASE WHEN s.n IS NULL THEN CAST(x.dept = y.dept AS INT) ELSE coalesce(m.people, 0) / s.n END AS rate,
         CASE WHEN x.dept = y.dept THEN coalesce(s.gone / s.n, 0) ELSE 0 END AS exit_rate
  FROM depts x CROSS JOIN depts y LEFT JOIN starts s ON s.a = x.dept
  LEFT JOIN moves m ON m.a = x.dept AND m.b = y.dept LEFT JOIN joins j ON j.b = y.dept
), ahead AS (
  SELECT 0 AS month_ahead, dept, CAST(now AS DOUBLE) AS headcount, CAST(0 AS DOUBLE) AS exits FROM depts
  UNION ALL
  SELECT p.month_ahead + 1, r.b, CAST(any_value(r.joins) + sum(p.headcount * r.rate) AS DOUBLE), CAST(sum(p.headcount * r.exit_rate) AS DOUBLE)
  FROM ahead p JOIN rates r ON r.a = p.dept WHERE p.month_ahead < 12 GROUP BY p.month_ahead, r.b
)
SELECT month_ahead, nullif(dept, '') AS department_key, headcount, exits FROM ahead WHERE month_ahead > 0
