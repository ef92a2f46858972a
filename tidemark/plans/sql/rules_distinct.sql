-- Distinct routing keys of each rule snapshot.
SELECT DISTINCT snapshot_at, isddl, db_name, table_name FROM sync_rules
