-- Distinct members of all eight dimensions in the 2021-01-01 staged snapshot.
WITH m AS (
  SELECT 'department' AS dimension, nullif(lower(rtrim(department_desc)), '') AS member_key, rtrim(department_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'position' AS dimension, nullif(lower(rtrim(position_desc)), '') AS member_key, rtrim(position_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'marital_status' AS dimension, nullif(lower(rtrim(marital_status_desc)), '') AS member_key, rtrim(marital_status_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'shift' AS dimension, nullif(lower(rtrim(shift_desc)), '') AS member_key, rtrim(shift_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'race' AS dimension, nullif(lower(rtrim(race_desc)), '') AS member_key, rtrim(race_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'situation' AS dimension, nullif(lower(rtrim(situation_desc)), '') AS member_key, rtrim(situation_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'citizenship' AS dimension, nullif(lower(rtrim(citizenship_desc)), '') AS member_key, rtrim(citizenship_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
  UNION ALL SELECT 'contract_type' AS dimension, nullif(lower(rtrim(contract_type_desc)), '') AS member_key, rtrim(contract_type_desc) AS spelling FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
)
SELECT dimension, member_key, min(spelling) AS spelling, list_sort(list_distinct(list(spelling))) AS spellings,
       count(*) AS rows
FROM m WHERE member_key IS NOT NULL
GROUP BY dimension, member_key
