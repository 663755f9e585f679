"""Run a text job on a data directory and write its result: ``python -m tastemap.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tastemap.cli import session
from tastemap.llm.jobs import JOBS
from tastemap.storage.folders import TableFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a table named after the job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="tastemap.llm", description="Prepare text for training language models."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data_dir",
        help="a folder with the tables documents, labels, benchmark, pages or files",
    )
    parser.add_argument("output_dir", help="where the result goes")
    arguments = parser.parse_args(argv)

    spark, job = session(), jobs[arguments.job]
    options = (
        {"output_dir": arguments.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    output = TableFolder(spark, arguments.output_dir)
    result_df = output.write(arguments.job, job(spark, arguments.data_dir, **options))
    print(f"{result_df.count()} rows in {output.path(arguments.job)}")


if __name__ == "__main__":
    main()
