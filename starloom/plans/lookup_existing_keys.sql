-- Members of the 2021-01-01 staged snapshot with the key they already have, NULL if new.
WITH m AS (
  SELECT DISTINCT * FROM (
  SELECT 'department' AS dimension, nullif(lower(rtrim(department_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'position' AS dimension, nullif(lower(rtrim(position_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'marital_status' AS dimension, nullif(lower(rtrim(marital_status_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'shift' AS dimension, nullif(lower(rtrim(shift_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'race' AS dimension, nullif(lower(rtrim(race_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'situation' AS dimension, nullif(lower(rtrim(situation_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'citizenship' AS dimension, nullif(lower(rtrim(citizenship_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'contract_type' AS dimension, nullif(lower(rtrim(contract_type_desc)), '') AS member_key FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  ) WHERE member_key IS NOT NULL
), p AS (
  SELECT dimension, lower(rtrim(member_desc)) AS member_key, min(member_id) AS member_id,
         arg_min(member_desc, member_id) AS published_desc
  FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
  WHERE member_desc IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.dimension, m.member_key, CAST(p.member_id AS SMALLINT) AS member_id, p.published_desc
FROM m LEFT JOIN p USING (dimension, member_key)
