-- Payload columns and declared source types per captured table.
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
  FROM change_rows WHERE is_ddl_text = 'false' AND elem->>'$.id' IS NOT NULL GROUP BY ALL), nonddl AS (
  SELECT * FROM env WHERE is_ddl_text = 'false'
), used AS (
  SELECT database, "table", k AS column_name, count(*) AS rows_seen,
         count(*) FILTER (WHERE json_type(elem, '$."' || k || '"') = 'NULL') AS null_values
  FROM (SELECT database, "table", elem, unnest(json_keys(elem)) AS k
        FROM (SELECT database, "table", unnest(elems) AS elem FROM nonddl) WHERE json_type(elem) = 'OBJECT')
  GROUP BY ALL
), declared AS (
  SELECT database, "table", k AS column_name, arg_max(t, (es, kafka_offset)) AS mysql_type
  FROM (SELECT database, "table", es, kafka_offset, k, json_extract_string(doc, '$.mysqlType."' || k || '"') AS t
        FROM (SELECT *, unnest(json_keys(doc, '$.mysqlType')) AS k FROM nonddl WHERE json_type(doc, '$.mysqlType') = 'OBJECT'))
  WHERE t IS NOT NULL GROUP BY ALL
)
SELECT database, "table", column_name, d.mysql_type, coalesce(u.rows_seen, 0) AS rows_seen,
       coalesce(u.null_values, 0) AS null_values
FROM used u FULL OUTER JOIN declared d USING (database, "table", column_name)
