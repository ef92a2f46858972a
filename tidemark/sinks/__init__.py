"""Writers: idempotent batch appends, keyed upserts, sharded JDBC loads."""
