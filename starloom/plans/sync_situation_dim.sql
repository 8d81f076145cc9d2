-- Situation members keyed on the file's id after syncing with the 2021-01-01 staged snapshot.
WITH r AS (
  SELECT CASE WHEN regexp_matches(situation_id, '^ *0*([0-9]{1,5}) *$') AND CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS INTEGER) <= 32767 THEN CAST(regexp_extract(situation_id, '^ *0*([0-9]{1,5}) *$', 1) AS SMALLINT) END AS id, lower(rtrim(situation_desc)) AS k, rtrim(situation_desc) AS spelling
  FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
), per AS (
  SELECT id, count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS labels,
         min(spelling) AS spelling, max(k) AS k
  FROM r WHERE id IS NOT NULL GROUP BY id
), cur AS (
  SELECT DISTINCT member_id, member_desc FROM wh_dimension_members WHERE dimension = 'situation'
)
SELECT CAST(per.id AS SMALLINT) AS member_id,
       CASE WHEN cur.member_desc IS NOT NULL AND lower(rtrim(cur.member_desc)) IS NOT DISTINCT FROM per.k
            THEN cur.member_desc ELSE per.spelling END AS member_desc
FROM per LEFT JOIN cur ON cur.member_id = per.id
WHERE (SELECT count(*) FROM per WHERE labels > 1) = 0
