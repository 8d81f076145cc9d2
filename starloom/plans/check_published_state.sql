-- Broken promises in the published warehouse, one row per finding.
WITH m AS (SELECT * FROM wh_dimension_members),
refs AS (
  SELECT 'marital_status_id' AS subject, 'marital_status' AS dimension, marital_status_id AS member_id FROM wh_employee
  UNION ALL SELECT 'position_id', 'position', position_id FROM wh_employee
  UNION ALL SELECT 'department_id', 'department', department_id FROM wh_employee
  UNION ALL SELECT 'shift_id', 'shift', shift_id FROM wh_employee
  UNION ALL SELECT 'citizenship_id', 'citizenship', citizenship_id FROM wh_employee
  UNION ALL SELECT 'contract_type_id', 'contract_type', contract_type_id FROM wh_employee
  UNION ALL SELECT 'race_id', 'race', race_id FROM wh_employee
  UNION ALL SELECT 'situation_id', 'situation', situation_id FROM wh_employee
), dims AS (
  SELECT unnest(['department', 'position', 'marital_status', 'shift', 'race', 'situation', 'citizenship',
                 'contract_type']) AS dimension
)
SELECT 'duplicate_employee' AS "check", 'wh_employee' AS subject, CAST(emp_id AS VARCHAR) AS key, count(*) AS occurrences
FROM wh_employee GROUP BY emp_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_key', subject, CAST(member_id AS VARCHAR), count(*)
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.dimension = r.dimension AND m.member_id = r.member_id)
GROUP BY subject, member_id
UNION ALL
SELECT 'orphan_parent', 'position', CAST(p.member_id AS VARCHAR), count(*)
FROM m p
WHERE p.dimension = 'position'
  AND NOT EXISTS (SELECT 1 FROM m d WHERE d.dimension = 'department' AND d.member_id = p.parent_id)
GROUP BY p.member_id
UNION ALL
SELECT 'duplicate_member', dimension, CAST(member_id AS VARCHAR), count(*)
FROM m GROUP BY dimension, member_id HAVING count(*) > 1
UNION ALL
SELECT 'mark_below_key', d.dimension, CAST(k.high_water AS VARCHAR), 1
FROM dims d
LEFT JOIN (SELECT dimension, max(member_id) AS largest FROM m GROUP BY dimension) l USING (dimension)
LEFT JOIN wh_key_marks k USING (dimension)
WHERE k.high_water IS NULL OR k.high_water < l.largest
