-- Page views per hour label of the behaviour topic.
WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM behavior_log
), parsed AS (
  SELECT value->>'$.ts' AS t FROM rec
  WHERE value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
), timed AS (
  SELECT CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')
              WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
         END AS event_ts
  FROM parsed
)
SELECT strftime(event_ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv
FROM timed WHERE event_ts IS NOT NULL GROUP BY 1
