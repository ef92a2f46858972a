-- Application events and distinct users per hour and upper-cased message type.
WITH events AS (
  SELECT kafka_offset,
         CASE WHEN regexp_full_match(value->>'$.rowtime', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(value->>'$.rowtime', '%Y-%m-%dT%H:%M:%SZ') END AS rowtime,
         value->>'$.user_name' AS user_name,
         value->>'$.event.message_type' AS message_type,
         value->>'$.event.message' AS message
  FROM app_messages
  WHERE value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT date_trunc('hour', rowtime) AS hour, upper(message_type) AS message_type, count(*) AS events,
       count(DISTINCT user_name) AS users
FROM events WHERE rowtime IS NOT NULL GROUP BY ALL
