"""Command line: ``python -m tidemark JOB BASE_DIR [OUT_DIR]``.

Runs one named job over the Parquet tables in ``BASE_DIR`` and writes the
result as Parquet to ``OUT_DIR``, or shows the first rows when it is absent.
"""

from __future__ import annotations

import argparse

from tidemark.catalog import JOBS
from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", nargs="?", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.job](spark, args.base_dir)
    if args.out_dir:
        result.write.mode("errorifexists").parquet(args.out_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
