-- Foreign keys a load of the 2021-01-01 staged snapshot would break. Looked-up keys come from the synced
-- members themselves, so only two rules can fail: every situation id is orphaned when the situation sync
-- fails (an id with two labels), and an overridden title points at a department key the sync did not keep.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$')
                   AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767
              THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS sid
  FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
), bad_situations AS (
  SELECT sid FROM t WHERE sid IS NOT NULL GROUP BY sid
  HAVING count(DISTINCT lower(rtrim(situation_desc)))
         + max(CASE WHEN situation_desc IS NULL THEN 1 ELSE 0 END) > 1
), title_checks AS (
  SELECT nullif(lower(rtrim(position_desc)), '') AS title FROM t
  WHERE nullif(lower(rtrim(position_desc)), '') IS NOT NULL
  GROUP BY 1
  HAVING count(DISTINCT CASE WHEN lower(rtrim(position_desc)) = 'accountant i'
                                  AND nullif(lower(rtrim(department_desc)), '') IS NOT NULL
                             THEN 'accountant i' ELSE nullif(lower(rtrim(department_desc)), '') END)
         + max(CASE WHEN nullif(lower(rtrim(department_desc)), '') IS NULL THEN 1 ELSE 0 END) <> 1
      OR max(nullif(lower(rtrim(department_desc)), '')) IS NULL
)
SELECT 'fact.situation_id' AS relationship, sid AS key_value, count(*) AS child_rows
FROM t WHERE sid IS NOT NULL AND EXISTS (SELECT 1 FROM bad_situations)
GROUP BY sid
UNION ALL
SELECT 'position.department_id', CAST(1 AS SMALLINT), CAST(1 AS BIGINT)
WHERE NOT EXISTS (SELECT 1 FROM title_checks)
  AND EXISTS (SELECT 1 FROM t WHERE lower(rtrim(position_desc)) = 'accountant i'
                                AND nullif(lower(rtrim(department_desc)), '') IS NOT NULL)
  AND 1 NOT IN (
    SELECT min(member_id)
    FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
    WHERE dimension = 'department' AND member_desc IS NOT NULL
      AND lower(rtrim(member_desc)) IN (SELECT nullif(lower(rtrim(department_desc)), '') FROM t)
    GROUP BY lower(rtrim(member_desc)))
