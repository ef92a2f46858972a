-- Validity intervals of member.user_info rows, each change valid until the next change of its key.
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
), counts AS (
  SELECT database, "table", elem->>'$.id' AS pk, count(*) AS changes
  FROM change_rows WHERE is_ddl_text = 'false' AND elem->>'$.id' IS NOT NULL GROUP BY ALL), keyed AS (
  SELECT elem->>'$.id' AS pk, es, ts, id, pos, kafka_offset, type, CAST(elem AS VARCHAR) AS row_text, elem
  FROM change_rows
  WHERE is_ddl_text = 'false' AND database = 'member' AND "table" = 'user_info' AND es IS NOT NULL
    AND elem->>'$.id' IS NOT NULL
), dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pk, es, ts, id, pos, row_text ORDER BY kafka_offset) AS rn FROM keyed
  ) WHERE rn = 1
)
SELECT pk, es AS valid_from,
       lead(es) OVER (PARTITION BY pk ORDER BY es, ts, id, pos, kafka_offset) AS valid_to,
       type, elem->>'$.name' AS name, elem->>'$.age' AS age, elem->>'$.sex' AS sex, elem->>'$.addr' AS addr
FROM dedup
