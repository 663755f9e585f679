"""Command-line interface. The master URL and all other Spark configuration come from ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tastemap.catalog import JOBS, description
from tastemap.operators.feature_store import FeatureStore
from tastemap.operators.kmeans import RANDOM, REPEATABLE
from tastemap.operators.selection import DEFAULT_K_VALUES
from tastemap.plans import scoring, segmentation
from tastemap.sources.layouts import DIALECTS, Dialect, infer_dialect
from tastemap.sources.tables import rating_data_paths, read_rating_data, table_path
from tastemap.storage.folders import TableFolder
from tastemap.storage.paths import input_digest
from tastemap.streaming.feeds import Feed

MAX_DISPLAY_ROWS = 60
MAX_DISPLAY_CHARS = 100

# Segmentation reports in display order, mapped to their sort keys.
REPORTS = {
    "malformed_lines": ("source", "fault"),
    "repeated_ids": ("source", "id"),
    "exploration": ("section", "rating", "-value", "label"),
    "users_left_out": ("reason",),
    "k_comparison": ("k",),
    "segments": ("cluster",),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastemap").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def _segment(arguments: argparse.Namespace) -> None:
    spark = session()
    job_args = (spark, arguments.data_dir, arguments.output_dir, arguments.k_values)
    if dialect := _resolve_dialect(spark, arguments):
        segmentation.segment_files(
            *job_args, dialect, REPEATABLE if arguments.repeatable else RANDOM
        )
    elif arguments.repeatable:
        segmentation.segment_users_repeatable(*job_args)
    else:
        segmentation.segment_users(*job_args)

    reports = TableFolder(spark, arguments.output_dir).subfolder("reports")
    for name, sort_keys in REPORTS.items():
        if reports.has(name):
            _show_table(name, reports.read(name).orderBy(*map(expr, sort_keys)))


def _score_command(arguments: argparse.Namespace) -> None:
    spark = session()
    dialect = _resolve_dialect(spark, arguments)
    scored_df = scoring.score_users(
        spark, arguments.data_dir, arguments.model_dir, arguments.output_dir, dialect
    )
    _show_table(
        "users per segment", scored_df.groupBy("cluster").count().orderBy("cluster")
    )


def _refresh_command(arguments: argparse.Namespace) -> None:
    spark = session()
    store = FeatureStore(TableFolder(spark, arguments.output_dir))
    source_digest = input_digest(rating_data_paths(spark, arguments.data_dir))
    store.merge(
        arguments.batch, read_rating_data(spark, arguments.data_dir), source_digest
    )


def _run_command(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    option_names = ("k", "k_values", "cutoff", "strict", "dialect", "model_dir")
    options = {name: getattr(arguments, name) for name in option_names}
    options["feed"] = arguments.feed and Feed(
        arguments.feed, arguments.files_per_batch, arguments.poll_seconds
    )
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(options.keys() - job_params.keys()):
        raise SystemExit(
            f"{arguments.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    if arguments.feed and not arguments.output_dir:
        raise SystemExit(
            "A feed needs an output folder, in which the stream keeps its place"
        )
    if "output_dir" in job_params:
        options["output_dir"] = arguments.output_dir

    spark = session()
    if "tally" in job_params:
        options["tally"] = Observation()
    result_df = job(spark, arguments.data_dir, **options)
    if arguments.output_dir and "output_dir" not in job_params:
        result_df = TableFolder(spark, arguments.output_dir).write(
            arguments.job, result_df
        )
    elif "tally" in options:
        result_df.count()
    _show_table(arguments.job, result_df)
    if "tally" in options:
        print(
            "{n_malformed} of {n_rows} rows came from malformed lines".format(
                **options["tally"].get
            )
        )


def _list_jobs_command(arguments: argparse.Namespace) -> None:
    if arguments.job:
        print(description(JOBS[arguments.job]))
        return
    for name, job in JOBS.items():
        print(f"{name:32}{description(job).splitlines()[0]}")


def session() -> SparkSession:
    """Get or create a SparkSession, disabling the Spark UI and progress bar unless run via ``spark-submit``."""
    builder = SparkSession.builder.appName("tastemap")
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config("spark.ui.enabled", "false").config(
            "spark.ui.showConsoleProgress", "false"
        )
    return builder.getOrCreate()


def _resolve_dialect(
    spark: SparkSession, arguments: argparse.Namespace
) -> Dialect | None:
    """Return ``--dialect`` if set, None for typed tables, or else the dialect inferred from the directory name."""
    if arguments.dialect or table_path(spark, arguments.data_dir, "ratings").exists():
        return arguments.dialect
    return infer_dialect(arguments.data_dir)


def _show_table(title: str, df: DataFrame) -> None:
    """Print the first rows of a DataFrame, rounding doubles for display."""
    round_exprs = {
        "double": "round(`{0}`, 4) AS `{0}`",
        "array<double>": "transform(`{0}`, x -> round(x, 3)) AS `{0}`",
    }
    print(title)
    columns = (
        round_exprs.get(dtype, "`{0}`").format(name) for name, dtype in df.dtypes
    )
    df.selectExpr(*columns).show(MAX_DISPLAY_ROWS, MAX_DISPLAY_CHARS)


def _dialect(code: str) -> Dialect:
    for dialect in DIALECTS:
        if dialect.code == code.upper():
            return dialect
    raise argparse.ArgumentTypeError("must be A (tabs and pipes) or B (double colons)")


def _parse_date_to_epoch(text: str) -> int:
    return int(
        datetime.combine(date.fromisoformat(text), time(), timezone.utc).timestamp()
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemap", description="Segment an audience by its movie ratings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    dialect_help = "read raw files of dialect A or B, whatever the folder is called"

    segment = commands.add_parser(
        "segment", help="run the whole segmentation and show its reports"
    )
    segment.add_argument("data_dir", help="a folder of typed tables or of raw files")
    segment.add_argument(
        "output_dir", help="where the assignments, the reports and the model go"
    )
    segment.add_argument(
        "--k-values",
        type=int,
        nargs="+",
        default=DEFAULT_K_VALUES,
        help="cluster counts to try",
    )
    segment.add_argument(
        "--repeatable",
        action="store_true",
        help="start from fixed users, not at random",
    )
    segment.add_argument("--dialect", type=_dialect, help=dialect_help)
    segment.set_defaults(command=_segment)

    score = commands.add_parser(
        "score", help="place users in the segments of a saved model"
    )
    score.add_argument("data_dir", help="a folder of typed tables or of raw files")
    score.add_argument("output_dir", help="where the table 'scores' goes")
    score.add_argument(
        "--model-dir",
        required=True,
        help="the output folder of an earlier segmentation",
    )
    score.add_argument("--dialect", type=_dialect, help=dialect_help)
    score.set_defaults(command=_score_command)

    refresh = commands.add_parser(
        "refresh", help="merge a batch of new ratings into a stored feature table"
    )
    refresh.add_argument(
        "data_dir", help="typed tables: the new ratings, with all profiles and movies"
    )
    refresh.add_argument("output_dir", help="where the feature table is kept")
    refresh.add_argument(
        "--batch", required=True, help="the batch's name; each name is merged only once"
    )
    refresh.set_defaults(command=_refresh_command)

    run = commands.add_parser(
        "run", help="run any single job and show the head of its result"
    )
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command 'jobs'")
    run.add_argument("data_dir")
    run.add_argument(
        "output_dir",
        nargs="?",
        help="where the job's tables go; nothing is kept without it",
    )
    run.add_argument("--k", type=int, help="the cluster count of a single fit")
    run.add_argument(
        "--k-values", type=int, nargs="+", help="the cluster counts to compare"
    )
    run.add_argument(
        "--cutoff",
        type=_parse_date_to_epoch,
        help="the UTC day, as YYYY-MM-DD, on which new ratings begin",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="stop at a user with a null feature",
    )
    run.add_argument("--dialect", type=_dialect, help=dialect_help)
    run.add_argument(
        "--model-dir",
        help="the output folder of a segmentation whose model the job is to use",
    )
    run.add_argument(
        "--feed", help="the folder into which a stream's rating files arrive"
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of the feed that one batch takes",
    )
    run.add_argument(
        "--poll-seconds", type=int, help="keep watching the feed, looking this often"
    )
    run.set_defaults(command=_run_command)

    jobs = commands.add_parser("jobs", help="list the jobs, or explain one")
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    jobs.set_defaults(command=_list_jobs_command)
    return parser
