-- Contract types a lone sync with the 2021-01-01 snapshot would delete while fact rows still use them.
WITH inc AS (
  SELECT DISTINCT lower(rtrim(contract_type_desc)) AS k
  FROM hr_staged_rows
  WHERE snapshot_date = DATE '2021-01-01' AND nullif(lower(rtrim(contract_type_desc)), '') IS NOT NULL
), cur AS (
  SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'contract_type'
), kept AS (
  SELECT min(member_id) AS member_id FROM cur
  WHERE member_desc IS NOT NULL AND lower(rtrim(member_desc)) IN (SELECT k FROM inc)
  GROUP BY lower(rtrim(member_desc))
), deleted AS (
  SELECT * FROM cur WHERE member_id NOT IN (SELECT member_id FROM kept)
)
SELECT d.member_id, d.member_desc, count(*) AS fact_rows, CAST(0 AS BIGINT) AS position_rows
FROM deleted d JOIN wh_employee e ON e.contract_type_id = d.member_id
GROUP BY d.member_id, d.member_desc
