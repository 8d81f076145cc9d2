-- Members after everyone was retired and the feed of 2022-11-18 was loaded again, with new keys above the old marks.
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
    FROM hr_feed_lines WHERE snapshot_date = DATE '2022-11-18' AND line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
), accepted AS (
    SELECT * FROM fields WHERE len(f) = 18 AND len(list_filter(f, lambda x: length(x) > 1000)) = 0
), long AS (
    SELECT CAST(trim(f[1]) AS BIGINT) AS emp_id, lower(rtrim(f[7], ' ')) AS department,
           unnest([{d: 'department', s: f[7]}, {d: 'position', s: f[6]}, {d: 'marital_status', s: f[10]}, {d: 'shift', s: f[8]},
                   {d: 'race', s: f[13]}, {d: 'citizenship', s: f[12]}, {d: 'contract_type', s: f[9]}, {d: 'situation', s: f[17]}]) AS m,
           CAST(trim(f[16]) AS SMALLINT) AS situation_id
    FROM accepted
), members AS (
    SELECT m.d AS dimension, lower(rtrim(m.s, ' ')) AS key, min(rtrim(m.s, ' ')) AS member_desc, min(department) AS department,
           min(situation_id) AS situation_id, count(DISTINCT emp_id) AS employees
    FROM long WHERE rtrim(m.s, ' ') <> '' GROUP BY ALL
), keyed AS (
    SELECT m.*, CAST(CASE WHEN m.dimension = 'situation' THEN m.situation_id
                     ELSE coalesce(k.high_water, 0) + row_number() OVER (PARTITION BY m.dimension ORDER BY m.key) END AS SMALLINT) AS member_id
    FROM members m LEFT JOIN wh_key_marks k ON k.dimension = m.dimension
), retired AS (
    SELECT dimension, lower(rtrim(member_desc, ' ')) AS key, min(member_id) AS retired_id FROM wh_dimension_members GROUP BY ALL
)
SELECT k.dimension, k.member_id, k.member_desc, d.member_id AS parent_id, r.retired_id, k.employees
FROM keyed k
LEFT JOIN keyed d ON k.dimension = 'position' AND d.dimension = 'department'
                 AND d.key = CASE WHEN k.key = 'accountant i' THEN 'finance' ELSE k.department END
LEFT JOIN retired r ON r.dimension = k.dimension AND r.key = k.key
