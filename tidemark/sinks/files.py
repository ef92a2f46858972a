"""Write ``(path, text)`` rows as individual UTF-8 files under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_tree(df: DataFrame, root: str, path_col: str = "path", text_col: str = "text") -> None:
    """Write each row's text to ``root/<path>``, creating folders as needed.

    Rows are written by the executors holding them, through the file system
    ``root`` names (a local or mounted folder, HDFS or an object store
    supported by pyarrow).  Paths are relative, so the tree keeps its layout.
    """
    base = root.rstrip("/")

    def write_partition(rows):
        from pyarrow import fs

        filesystem, prefix = fs.FileSystem.from_uri(base if "://" in base else "file://" + base)
        for row in rows:
            target = f"{prefix}/{row[path_col]}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as out:
                out.write((row[text_col] or "").encode("utf-8"))

    df.select(path_col, text_col).foreachPartition(write_partition)
