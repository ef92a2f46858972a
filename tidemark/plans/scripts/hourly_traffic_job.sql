-- Hourly page views and distinct users from the behaviour topic, as one SQL job.
-- $source and $sink are filled in by the submitter; $tag keeps names unique.
SET spark.sql.session.timeZone = UTC;

CREATE TEMPORARY VIEW user_log_$tag
USING parquet OPTIONS (path '$source');

CREATE TABLE pvuv_sink_$tag (dt STRING, pv BIGINT, uv BIGINT)
USING parquet LOCATION '$sink';

INSERT INTO pvuv_sink_$tag
SELECT date_format(event_ts, 'yyyy-MM-dd HH:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (
  SELECT j.user_id,
         CASE WHEN j.ts RLIKE '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$' THEN try_to_timestamp(j.ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
              WHEN j.ts RLIKE '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$' THEN try_to_timestamp(j.ts, 'yyyy-MM-dd HH:mm:ss')
         END AS event_ts
  FROM (
    SELECT from_json(value, 'user_id STRING, item_id STRING, category_id STRING, behavior STRING, ts STRING, _corrupt_record STRING',
                     map('columnNameOfCorruptRecord', '_corrupt_record',
                         'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')) AS j, value
    FROM (SELECT DISTINCT kafka_partition, kafka_offset, value FROM user_log_$tag)
  )
  WHERE value <> '' AND j IS NOT NULL AND j._corrupt_record IS NULL
    AND startswith(btrim(value, ' \t\r\n'), '{') AND json_array_length(concat('[', value, ',0]')) = 2
)
WHERE event_ts IS NOT NULL
GROUP BY 1;
