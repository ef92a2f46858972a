-- Change-topic records that are not one complete JSON object, with the reason.
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM binlog_raw
), judged AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN value = '' THEN 'empty'
              WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
         END AS reason
  FROM rec
)
SELECT * FROM judged WHERE reason IS NOT NULL
