-- Repeated deliveries and producer retries per change topic.
WITH per_record AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, max(value) AS value
  FROM binlog_raw GROUP BY ALL
), totals AS (
  SELECT topic, sum(copies) AS delivered, count(*) AS records FROM per_record GROUP BY topic
), retried AS (
  SELECT a.topic, count(*) AS retried
  FROM per_record a
  WHERE a.value IS NOT NULL AND a.value <> ''
    AND EXISTS (SELECT 1 FROM per_record b
                WHERE b.topic = a.topic AND b.value = a.value AND b.kafka_offset < a.kafka_offset)
  GROUP BY a.topic
)
SELECT t.topic, CAST(t.delivered AS BIGINT) AS delivered, t.records,
       CAST(t.delivered - t.records AS BIGINT) AS redelivered, coalesce(r.retried, 0) AS retried
FROM totals t LEFT JOIN retried r USING (topic)
