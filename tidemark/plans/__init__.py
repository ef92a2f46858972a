"""Named jobs: each reads its tables under a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and reads
``<base_dir>/<table>.parquet``.
"""
