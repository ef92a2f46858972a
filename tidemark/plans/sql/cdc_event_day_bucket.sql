-- Archive folder database/table/dt=yyyyMMdd of every change record.
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM binlog_raw
), checked AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE WHEN value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM rec
), parsed AS (
  SELECT topic, kafka_partition, kafka_offset, doc IS NOT NULL AS ok,
         json_extract_string(doc, '$.database') AS db, json_extract_string(doc, '$.table') AS tbl,
         CASE WHEN regexp_full_match(json_extract_string(doc, '$.es'), '-?[0-9]+')
              THEN try_cast(json_extract_string(doc, '$.es') AS BIGINT) END AS es
  FROM checked
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN ok AND db IS NOT NULL AND tbl IS NOT NULL AND es IS NOT NULL
            THEN db || '/' || tbl || '/dt=' || strftime(make_timestamp(es * 1000), '%Y%m%d')
            ELSE 'failed_00000000' END AS bucket
FROM parsed
