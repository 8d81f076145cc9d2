-- Per dimension: the mark a load of the 2021-01-01 staged snapshot saves and the keys it issues.
WITH s AS (
  SELECT * FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
), inc AS (
  SELECT DISTINCT 'department' AS dimension, lower(rtrim(department_desc)) AS k FROM s WHERE nullif(lower(rtrim(department_desc)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'position' AS dimension, lower(rtrim(position_desc)) AS k FROM s WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'marital_status' AS dimension, lower(rtrim(marital_status_desc)) AS k FROM s WHERE nullif(lower(rtrim(marital_status_desc)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'shift' AS dimension, lower(rtrim(shift_desc)) AS k FROM s WHERE nullif(lower(rtrim(shift_desc)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'race' AS dimension, lower(rtrim(race_desc)) AS k FROM s WHERE nullif(lower(rtrim(race_desc)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'citizenship' AS dimension, lower(rtrim(citizenship_desc)) AS k FROM s WHERE nullif(lower(rtrim(citizenship_desc)), '') IS NOT NULL
  UNION ALL SELECT DISTINCT 'contract_type' AS dimension, lower(rtrim(contract_type_desc)) AS k FROM s WHERE nullif(lower(rtrim(contract_type_desc)), '') IS NOT NULL
), cur AS (
  SELECT dimension, lower(rtrim(member_desc)) AS k, min(member_id) AS member_id
  FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
  WHERE member_desc IS NOT NULL GROUP BY 1, 2
), dims AS (
  SELECT unnest(['department', 'position', 'marital_status', 'shift', 'race', 'situation', 'citizenship',
                 'contract_type']) AS dimension
), old AS (
  SELECT d.dimension, coalesce(k.high_water, 0) AS old_mark FROM dims d LEFT JOIN wh_key_marks k USING (dimension)
), gen AS (
  SELECT i.dimension, count(*) FILTER (WHERE c.k IS NULL) AS new_members,
         max(c.member_id) AS largest_kept
  FROM inc i LEFT JOIN cur c USING (dimension, k) GROUP BY i.dimension
), title_depts AS (
  SELECT lower(rtrim(position_desc)) AS title,
         CASE WHEN lower(rtrim(position_desc)) = 'accountant i' AND nullif(lower(rtrim(department_desc)), '') IS NOT NULL
              THEN 'accountant i' ELSE nullif(lower(rtrim(department_desc)), '') END AS dept
  FROM s WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL
), bad_titles AS (
  SELECT title FROM title_depts GROUP BY title
  HAVING count(DISTINCT dept) + max(CASE WHEN dept IS NULL THEN 1 ELSE 0 END) <> 1 OR max(dept) IS NULL
), sit AS (
  SELECT CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS id, lower(rtrim(situation_desc)) AS k FROM s
), sit_ids AS (
  SELECT id, count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS labels FROM sit WHERE id IS NOT NULL GROUP BY id
), sit_cur AS (
  SELECT DISTINCT member_id FROM wh_dimension_members WHERE dimension = 'situation'
), failed AS (
  SELECT 'position' AS dimension WHERE EXISTS (SELECT 1 FROM bad_titles)
  UNION ALL SELECT 'situation' WHERE EXISTS (SELECT 1 FROM sit_ids WHERE labels > 1)
  UNION ALL SELECT o.dimension FROM old o JOIN gen g USING (dimension) WHERE o.old_mark + g.new_members > 32767
)
SELECT o.dimension,
       CAST(o.old_mark AS SMALLINT) AS old_mark,
       CAST(CASE WHEN f.dimension IS NOT NULL THEN 0
                 WHEN o.dimension = 'situation' THEN (SELECT count(*) FROM sit_ids WHERE id NOT IN (SELECT member_id FROM sit_cur))
                 ELSE coalesce(g.new_members, 0) END AS BIGINT) AS new_members,
       CAST(CASE WHEN f.dimension IS NOT NULL THEN o.old_mark
                 WHEN o.dimension = 'situation' THEN greatest(o.old_mark, coalesce((SELECT max(id) FROM sit_ids), 0))
                 ELSE o.old_mark + coalesce(g.new_members, 0) END AS SMALLINT) AS new_mark,
       CAST(CASE WHEN f.dimension IS NOT NULL THEN NULL
                 WHEN o.dimension = 'situation' THEN (SELECT max(id) FROM sit_ids)
                 WHEN coalesce(g.new_members, 0) > 0 THEN o.old_mark + g.new_members
                 ELSE g.largest_kept END AS SMALLINT) AS largest_key
FROM old o LEFT JOIN gen g USING (dimension) LEFT JOIN failed f USING (dimension)
