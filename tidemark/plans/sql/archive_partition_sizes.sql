-- Lines and UTF-8 bytes per archive folder (database, table, event day).
WITH archive AS (
  WITH rec AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM binlog_raw
  ), env AS (
    SELECT topic, kafka_partition, kafka_offset, kafka_ts,
           CASE WHEN regexp_full_match(value->>'$.id', '-?[0-9]+') THEN try_cast(value->>'$.id' AS BIGINT) END AS id,
           value->>'$.database' AS database, value->>'$.table' AS "table",
           CASE WHEN regexp_full_match(value->>'$.es', '-?[0-9]+') THEN try_cast(value->>'$.es' AS BIGINT) END AS es,
           CASE WHEN regexp_full_match(value->>'$.ts', '-?[0-9]+') THEN try_cast(value->>'$.ts' AS BIGINT) END AS ts,
           value->>'$.type' AS type,
           CASE WHEN value->>'$.isDdl' IN ('true', 'false') THEN value->>'$.isDdl' END AS is_ddl_text,
           value->>'$.sql' AS sql,
           json_extract(value, '$.data[*]') AS elems
    FROM rec
    WHERE value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
  ), elements AS (
    SELECT env.*, unnest(elems) AS elem, unnest(range(len(elems))) AS pos FROM env
  ), change_rows AS (
    SELECT * FROM elements WHERE json_type(elem) <> 'NULL'
  ), snapshots AS (
    SELECT DISTINCT snapshot_at FROM sync_rules
  ), placed AS (
    SELECT c.*, (SELECT max(s.snapshot_at) FROM snapshots s WHERE s.snapshot_at <= c.kafka_ts) AS snapshot_at
    FROM change_rows c
  ), routed AS (
    SELECT * FROM placed p
    WHERE EXISTS (SELECT 1 FROM sync_rules r WHERE r.snapshot_at = p.snapshot_at AND r.isddl = p.is_ddl_text
                  AND r.db_name = p.database AND r.table_name = p."table")
  )
  SELECT database, "table",
         coalesce(strftime(make_timestamp(es * 1000), '%Y%m%d'), 'failed_00000000') AS dt,
         concat_ws(',', coalesce(CAST(id AS VARCHAR), 'null'), coalesce(database, 'null'), coalesce("table", 'null'),
                   coalesce(CAST(es AS VARCHAR), 'null'), coalesce(CAST(ts AS VARCHAR), 'null'), coalesce(type, 'null'),
                   coalesce(elem->>'$.id', 'null'), coalesce(elem->>'$.name', 'null'),
                   coalesce(elem->>'$.addr', 'null')) AS line
  FROM routed
)
SELECT database, "table", dt, count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM archive GROUP BY ALL
