"""Run the whole forecasting job over a folder of tables.

Usage: ``python -m tickweave TABLES_DIR [--rounds N] [--master URL]``.
"""

from __future__ import annotations

import argparse
import dataclasses

from tickweave import jobs
from tickweave.config import DEFAULT
from tickweave.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tickweave", description=__doc__)
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rounds", type=int, default=DEFAULT.boosting.rounds)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    cfg = dataclasses.replace(
        DEFAULT, boosting=dataclasses.replace(DEFAULT.boosting, rounds=args.rounds)
    )
    spark = build_session(master=args.master)
    jobs.forecast_run(spark, args.tables_dir, cfg).show(200, truncate=False)


if __name__ == "__main__":
    main()
