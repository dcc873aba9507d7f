"""Command line: run one named job over a folder of tables.

    python -m lodestar JOB DATA_DIR [--show N] [--out PATH] [--master URL]

Without --out the first N rows are printed; with --out the whole result is
written as Parquet to PATH."""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodestar", description="Run a lodestar job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(f"lodestar-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
