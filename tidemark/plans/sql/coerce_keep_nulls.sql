-- Score rows coerced to the warehouse types, missing values kept as nulls.
WITH typed AS (
  SELECT load_seq, user_id AS raw_user_id, score AS raw_score, deleted AS raw_deleted, create_time AS raw_create_time,
         (user_id IS NULL OR user_id IN ('', 'null')) AS m_user,
         (score IS NULL OR score IN ('', 'null')) AS m_score,
         (deleted IS NULL OR deleted IN ('', 'null')) AS m_deleted,
         (create_time IS NULL OR create_time IN ('', 'null')) AS m_time,
         CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,20}') THEN try_cast(user_id AS UBIGINT) END AS c_user,
         score AS c_score,
         CASE WHEN regexp_full_match(deleted, '-?[0-9]{1,20}') THEN try_cast(deleted AS UTINYINT) END AS c_deleted,
         CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS c_time
  FROM score_rows
), judged AS (
  SELECT *, CASE WHEN NOT m_user AND c_user IS NULL THEN 'user_id'
                 WHEN NOT m_deleted AND c_deleted IS NULL THEN 'deleted'
                 WHEN NOT m_time AND c_time IS NULL THEN 'create_time' END AS bad_column
  FROM typed
)
SELECT load_seq,
       CAST(CASE WHEN m_user THEN NULL ELSE c_user END AS DECIMAL(20, 0)) AS user_id,
       CASE WHEN m_score THEN NULL ELSE c_score END AS score,
       CAST(CASE WHEN m_deleted THEN NULL ELSE c_deleted END AS INTEGER) AS deleted,
       CASE WHEN m_time THEN NULL ELSE c_time END AS create_time
FROM judged WHERE bad_column IS NULL
