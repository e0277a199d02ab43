"""Run one corpus job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from termwise.llm.jobs import JOBS
from termwise.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m termwise.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and the tables beside it",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result, which must not exist yet",
    )
    args = parser.parse_args(argv)
    jobs[args.job](start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
