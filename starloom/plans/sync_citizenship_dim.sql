-- Members of the citizenship dimension after syncing with the 2021-01-01 staged snapshot.
WITH inc AS (
  SELECT lower(rtrim(citizenship_desc)) AS k, min(rtrim(citizenship_desc)) AS spelling
  FROM hr_staged_rows
  WHERE snapshot_date = DATE '2021-01-01' AND nullif(lower(rtrim(citizenship_desc)), '') IS NOT NULL
  GROUP BY 1
), cur AS (
  SELECT lower(rtrim(member_desc)) AS k, min(member_id) AS member_id, arg_min(member_desc, member_id) AS member_desc
  FROM (SELECT DISTINCT dimension, member_id, member_desc FROM wh_dimension_members)
  WHERE dimension = 'citizenship' AND member_desc IS NOT NULL
  GROUP BY 1
), mark AS (
  SELECT coalesce(max(high_water), 0) AS m FROM wh_key_marks WHERE dimension = 'citizenship'
), kept AS (
  SELECT inc.k, cur.member_id, cur.member_desc FROM inc JOIN cur USING (k)
), fresh AS (
  SELECT inc.k, CAST((SELECT m FROM mark) + row_number() OVER (ORDER BY inc.k) AS SMALLINT) AS member_id,
         inc.spelling AS member_desc
  FROM inc LEFT JOIN cur USING (k) WHERE cur.k IS NULL
), synced AS (
  SELECT * FROM kept UNION ALL SELECT * FROM fresh
)
SELECT CAST(member_id AS SMALLINT) AS member_id, member_desc
FROM synced
WHERE (SELECT count(*) FROM synced WHERE member_id > 32767) = 0
