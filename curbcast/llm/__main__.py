"""Run one corpus job on a folder of input tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from curbcast.catalog import get_module_jobs
from curbcast.session import build_session
from curbcast.sources.published import publish


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_module_jobs("llm")
    parser = argparse.ArgumentParser(prog="python -m curbcast.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("output", help="folder to publish the result in")
    arguments = parser.parse_args(argv)
    publish(
        jobs[arguments.job](build_session(), arguments.data),
        arguments.output,
        "parquet",
    ).show(truncate=32)


if __name__ == "__main__":
    main()
