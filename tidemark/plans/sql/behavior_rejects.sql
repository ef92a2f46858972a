-- Behaviour records the traffic job skips, with the reason.
WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM behavior_log
), judged AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN value = '' THEN 'empty'
              WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
              WHEN value->>'$.ts' IS NULL THEN 'no_ts'
              WHEN NOT ((regexp_full_match(value->>'$.ts', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                         AND try_strptime(value->>'$.ts', '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
                     OR (regexp_full_match(value->>'$.ts', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         AND try_strptime(value->>'$.ts', '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'bad_ts'
         END AS reason
  FROM rec
)
SELECT * FROM judged WHERE reason IS NOT NULL
