-- Members appearing or disappearing between consecutive staged snapshots.
WITH m AS (
  SELECT DISTINCT * FROM (
  SELECT snapshot_date, 'department' AS dimension, nullif(lower(rtrim(department_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'position' AS dimension, nullif(lower(rtrim(position_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'marital_status' AS dimension, nullif(lower(rtrim(marital_status_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'shift' AS dimension, nullif(lower(rtrim(shift_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'race' AS dimension, nullif(lower(rtrim(race_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'situation' AS dimension, nullif(lower(rtrim(situation_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'citizenship' AS dimension, nullif(lower(rtrim(citizenship_desc)), '') AS member_key FROM hr_staged_rows
  UNION ALL SELECT snapshot_date, 'contract_type' AS dimension, nullif(lower(rtrim(contract_type_desc)), '') AS member_key FROM hr_staged_rows
  ) WHERE member_key IS NOT NULL
), p AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM hr_staged_rows)
), cur AS (
  SELECT p.snapshot_date, m.dimension, m.member_key FROM p JOIN m ON m.snapshot_date = p.snapshot_date
  WHERE p.prev_date IS NOT NULL
), prv AS (
  SELECT p.snapshot_date, m.dimension, m.member_key FROM p JOIN m ON m.snapshot_date = p.prev_date
)
SELECT snapshot_date, dimension, member_key, 'inserted' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
UNION ALL
SELECT snapshot_date, dimension, member_key, 'deleted' FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur)
