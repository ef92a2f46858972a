-- Newest value and version of every member.user_info cell.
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
), cells AS (
  SELECT coalesce(elem->>'$.id', 'null') || '_' || coalesce(elem->>'$.name', 'null') || '_' || coalesce(elem->>'$.sex', 'null') AS rowkey,
         es AS version, ts, id, pos, kafka_offset, type, q.qualifier,
         CASE q.qualifier WHEN 'name' THEN elem->>'$.name' ELSE elem->>'$.sex' END AS value
  FROM change_rows, (VALUES ('name'), ('sex')) AS q(qualifier)
  WHERE is_ddl_text = 'false' AND database = 'member' AND "table" = 'user_info' AND es IS NOT NULL
), best AS (
  SELECT rowkey, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, qualifier
      ORDER BY version DESC NULLS LAST, ts DESC NULLS LAST, id DESC NULLS LAST, pos DESC, value DESC NULLS LAST) AS rn
    FROM cells) WHERE rn = 1
)
SELECT rowkey, 'cf' AS family, qualifier, value, version FROM best
