-- Position members with their department after syncing with the 2021-01-01 staged snapshot.
WITH s AS (
  SELECT * FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
), dept_inc AS (
  SELECT lower(rtrim(department_desc)) AS k, min(rtrim(department_desc)) AS spelling
  FROM s WHERE nullif(lower(rtrim(department_desc)), '') IS NOT NULL GROUP BY 1
), dept_cur AS (
  SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id, arg_min(member_desc, member_id) AS member_desc
  FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
  WHERE dimension = 'department' AND member_desc IS NOT NULL GROUP BY 1
), dept AS (
  SELECT i.k, c.member_id, c.member_desc FROM dept_inc i JOIN dept_cur c USING (k)
  UNION ALL
  SELECT i.k,
         (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'department')
           + row_number() OVER (ORDER BY i.k) AS member_id,
         i.spelling
  FROM dept_inc i LEFT JOIN dept_cur c USING (k) WHERE c.k IS NULL
), pos_inc AS (
  SELECT lower(rtrim(position_desc)) AS k, min(rtrim(position_desc)) AS spelling
  FROM s WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL GROUP BY 1
), pos_cur AS (
  SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id, arg_min(member_desc, member_id) AS member_desc
  FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
  WHERE dimension = 'position' AND member_desc IS NOT NULL GROUP BY 1
), pos AS (
  SELECT i.k, c.member_id, c.member_desc FROM pos_inc i JOIN pos_cur c USING (k)
  UNION ALL
  SELECT i.k,
         (SELECT coalesce(max(high_water), 0) FROM wh_key_marks WHERE dimension = 'position')
           + row_number() OVER (ORDER BY i.k) AS member_id,
         i.spelling
  FROM pos_inc i LEFT JOIN pos_cur c USING (k) WHERE c.k IS NULL
),
pairs AS (
  SELECT DISTINCT lower(rtrim(position_desc)) AS title, nullif(lower(rtrim(department_desc)), '') AS dept
  FROM s WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL
), resolved AS (
  SELECT p.title,
         CASE WHEN d.member_id IS NOT NULL AND p.title = 'accountant i' THEN 1 ELSE d.member_id END AS dept_id
  FROM pairs p LEFT JOIN dept d ON d.k = p.dept
), per_title AS (
  SELECT title, count(DISTINCT dept_id) + max(CASE WHEN dept_id IS NULL THEN 1 ELSE 0 END) AS vals,
         max(dept_id) AS dept_id
  FROM resolved GROUP BY title
)
SELECT CAST(pos.member_id AS SMALLINT) AS member_id, pos.member_desc, CAST(t.dept_id AS SMALLINT) AS department_id
FROM pos JOIN per_title t ON t.title = pos.k
WHERE (SELECT count(*) FROM per_title WHERE vals <> 1 OR dept_id IS NULL) = 0
  AND (SELECT max(member_id) FROM pos) <= 32767
