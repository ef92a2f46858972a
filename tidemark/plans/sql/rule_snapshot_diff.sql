-- Routing keys each rule version adds or removes relative to the previous version.
WITH keys AS (
  SELECT DISTINCT snapshot_at, isddl, db_name, table_name FROM sync_rules
), versions AS (
  SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at
  FROM (SELECT DISTINCT snapshot_at FROM sync_rules)
)
SELECT k.snapshot_at, k.isddl, k.db_name, k.table_name, 'added' AS change
FROM keys k JOIN versions v USING (snapshot_at)
WHERE v.previous_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM keys p WHERE p.snapshot_at = v.previous_at AND p.isddl IS NOT DISTINCT FROM k.isddl
    AND p.db_name IS NOT DISTINCT FROM k.db_name AND p.table_name IS NOT DISTINCT FROM k.table_name)
UNION ALL
SELECT v.snapshot_at, p.isddl, p.db_name, p.table_name, 'removed' AS change
FROM versions v JOIN keys p ON p.snapshot_at = v.previous_at
WHERE NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.snapshot_at = v.snapshot_at AND k.isddl IS NOT DISTINCT FROM p.isddl
    AND k.db_name IS NOT DISTINCT FROM p.db_name AND k.table_name IS NOT DISTINCT FROM p.table_name)
