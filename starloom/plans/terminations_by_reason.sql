-- Leavers per situation and normalised reason, with the reason's share of its situation.
WITH l AS (
  SELECT emp_id, situation_id,
         nullif(lower(regexp_replace(regexp_replace(regexp_replace(nfc_normalize(termination_reason),
                '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '\.$', '')), '') AS reason_key
  FROM wh_employee
  WHERE termination_date IS NOT NULL AND termination_date <> DATE '1900-01-01'
), t AS (
  SELECT situation_id, count(DISTINCT emp_id) AS total FROM l GROUP BY situation_id
)
SELECT l.situation_id, l.reason_key, count(DISTINCT l.emp_id) AS leavers,
       count(DISTINCT l.emp_id) / any_value(t.total) AS share
FROM l JOIN t USING (situation_id)
GROUP BY l.situation_id, l.reason_key
