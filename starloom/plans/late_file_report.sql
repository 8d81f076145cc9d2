-- Files that arrived after a file of a newer snapshot of the same table.
WITH files AS (
  SELECT 'hr_feed_lines' AS table_name, source_file, min(snapshot_date) AS snapshot_date, min(received_at) AS arrived_at
  FROM hr_feed_lines GROUP BY source_file
  UNION ALL
  SELECT 'hr_staged_rows', source_file, min(snapshot_date), min(staged_at)
  FROM hr_staged_rows GROUP BY source_file
)
SELECT f.table_name, f.source_file, f.snapshot_date, f.arrived_at,
       max(g.snapshot_date) AS newer_snapshot_date,
       CAST(floor(epoch_us(f.arrived_at - min(g.arrived_at) FILTER (WHERE g.snapshot_date > f.snapshot_date))
                  / 86400000000.0) AS INTEGER) AS lag_days
FROM files f JOIN files g ON g.table_name = f.table_name AND g.arrived_at < f.arrived_at
GROUP BY f.table_name, f.source_file, f.snapshot_date, f.arrived_at
HAVING count(*) FILTER (WHERE g.snapshot_date > f.snapshot_date) > 0
