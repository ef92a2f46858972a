-- Columns changed by UPDATE messages, with the old value and the new one.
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
         json_extract(value, '$.data[*]') AS elems, value AS doc
  FROM rec
  WHERE value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
), elements AS (
  SELECT env.*, unnest(elems) AS elem, unnest(range(len(elems))) AS pos FROM env
), change_rows AS (
  SELECT * FROM elements WHERE json_type(elem) <> 'NULL'
), counts AS (
  SELECT database, "table", elem->>'$.id' AS pk, count(*) AS changes
  FROM change_rows WHERE is_ddl_text = 'false' AND elem->>'$.id' IS NOT NULL GROUP BY ALL), olds AS (
  SELECT topic, kafka_partition, kafka_offset, database, "table", es, elems,
         unnest(json_extract(doc, '$.old[*]')) AS old_elem, unnest(range(len(json_extract(doc, '$.old[*]')))) AS pos
  FROM env WHERE type = 'UPDATE' AND json_type(doc, '$.old') = 'ARRAY'
), paired AS (
  SELECT *, elems[pos + 1] AS new_elem FROM olds
  WHERE json_type(old_elem) = 'OBJECT' AND pos < len(elems) AND json_type(elems[pos + 1]) = 'OBJECT'
)
SELECT topic, kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos, database, "table", es,
       new_elem->>'$.id' AS row_id, k AS column_name, json_extract_string(old_elem, '$."' || k || '"') AS before,
       json_extract_string(new_elem, '$."' || k || '"') AS after
FROM (SELECT *, unnest(json_keys(old_elem)) AS k FROM paired)
