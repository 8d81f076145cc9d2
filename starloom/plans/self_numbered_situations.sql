-- Situations numbered 1, 2, ... by name, and rows whose file id names another label, snapshot 2021-01-01.
WITH rows AS (
    SELECT CASE WHEN regexp_full_match(situation_id, ' *0*[0-9]{1,5} *') AND CAST(trim(situation_id) AS BIGINT) <= 32767
                THEN CAST(trim(situation_id) AS SMALLINT) END AS id,
           rtrim(situation_desc, ' ') AS spelling, lower(rtrim(situation_desc, ' ')) AS key
    FROM hr_staged_rows WHERE snapshot_date = DATE '2021-01-01'
), members AS (
    SELECT CAST(row_number() OVER (ORDER BY key) AS SMALLINT) AS id, key, min(spelling) AS member_desc
    FROM rows WHERE key <> '' GROUP BY key
), held AS (
    SELECT r.id, count(*) AS fact_rows, count(*) FILTER (WHERE m.key IS NULL OR r.key IS DISTINCT FROM m.key) AS mislabelled_rows
    FROM rows r LEFT JOIN members m ON m.id = r.id WHERE r.id IS NOT NULL GROUP BY r.id
)
SELECT coalesce(m.id, h.id) AS situation_id, m.member_desc,
       coalesce(h.fact_rows, 0) AS fact_rows, coalesce(h.mislabelled_rows, 0) AS mislabelled_rows
FROM members m FULL JOIN held h ON h.id = m.id
