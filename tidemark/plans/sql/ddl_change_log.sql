-- Schema-change messages with their statements.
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
)
SELECT topic, kafka_partition, kafka_offset, database, "table", es, ts, type, sql FROM env WHERE is_ddl_text = 'true'
