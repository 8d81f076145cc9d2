-- Members after loading 2021-01-01 and 2022-02-01, undoing the latter and loading 2022-04-01 with keys above its marks;
-- none if an employee is listed twice in one of them, which fails its load.
WITH long AS (
    SELECT snapshot_date AS day, CAST(trim(emp_id, ' ') AS BIGINT) AS emp_id, lower(rtrim(department_desc, ' ')) AS department,
           unnest([{d: 'department', s: department_desc}, {d: 'position', s: position_desc}, {d: 'marital_status', s: marital_status_desc},
                   {d: 'shift', s: shift_desc}, {d: 'race', s: race_desc}, {d: 'citizenship', s: citizenship_desc},
                   {d: 'contract_type', s: contract_type_desc}, {d: 'situation', s: situation_desc}]) AS m,
           CAST(trim(situation_id, ' ') AS SMALLINT) AS situation_id
    FROM hr_staged_rows WHERE snapshot_date IN (DATE '2021-01-01', DATE '2022-02-01', DATE '2022-04-01')
), members AS (
    SELECT day, m.d AS dimension, lower(rtrim(m.s, ' ')) AS key, min(rtrim(m.s, ' ')) AS member_desc, min(department) AS department,
           min(situation_id) AS situation_id, count(DISTINCT emp_id) AS employees
    FROM long WHERE rtrim(m.s, ' ') <> '' GROUP BY ALL
), a AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY key) AS id FROM members WHERE day = DATE '2021-01-01'
), a_marks AS (
    SELECT dimension, max(id) AS mark FROM a GROUP BY dimension
), b AS (
    SELECT b.*, coalesce(a.id, mark + row_number() OVER (PARTITION BY b.dimension, a.id IS NULL ORDER BY b.key)) AS id
    FROM members b LEFT JOIN a USING (dimension, key) JOIN a_marks USING (dimension) WHERE b.day = DATE '2022-02-01'
), b_marks AS (
    SELECT dimension, greatest(max(id), any_value(mark)) AS mark FROM b JOIN a_marks USING (dimension) GROUP BY dimension
), c AS (
    SELECT c.* EXCLUDE (member_desc), coalesce(a.member_desc, c.member_desc) AS member_desc,
           CAST(CASE WHEN c.dimension = 'situation' THEN c.situation_id
                ELSE coalesce(a.id, mark + row_number() OVER (PARTITION BY c.dimension, a.id IS NULL ORDER BY c.key)) END AS SMALLINT) AS member_id
    FROM members c LEFT JOIN a USING (dimension, key) JOIN b_marks USING (dimension) WHERE c.day = DATE '2022-04-01'
)
SELECT c.dimension, c.member_id, c.member_desc,
       CASE WHEN c.dimension = 'position' AND c.key = 'accountant i' THEN CAST(1 AS SMALLINT) ELSE d.member_id END AS parent_id,
       CAST(CASE WHEN c.dimension = 'situation' THEN b.situation_id ELSE b.id END AS SMALLINT) AS undone_id, c.employees
FROM c
LEFT JOIN c d ON c.dimension = 'position' AND d.dimension = 'department' AND d.key = c.department
LEFT JOIN b ON b.dimension = c.dimension AND b.key = c.key
WHERE NOT EXISTS (SELECT 1 FROM long WHERE m.d = 'department' GROUP BY day, emp_id HAVING count(*) > 1)
