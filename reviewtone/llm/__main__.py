"""Run one corpus job over a folder of tables and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from reviewtone.llm import queries
from reviewtone.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and name[0] != "_"
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m reviewtone.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data", help="folder of Parquet tables")
    parser.add_argument("result", help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data).write.parquet(options.result)


if __name__ == "__main__":
    main()
